"""Model configuration.

One frozen ``ModelConfig`` drives every model operator. The two presets differ only in
switches that change weights or columns inside the same code path:

* ``standard()`` (the default) computes each indicator at its own grain, the way the
  methodology describes it.
* ``literal()`` reproduces the original SQL formulas as written, including their grain
  errors (repeated rows, the mirror trade balance and so on), so that
  results of the original workflow can be reproduced and compared.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class ModelConfig:
    base_year: int = 2021
    target_year: int = 2026
    # Year of the GDP and population columns used as the base value. Defaults to
    # ``base_year``; set it to keep the lookups' base column fixed while the trade slices
    # move (``potential_by_base_year``).
    lookup_base_year: int | None = None
    # When true, every base year present in the facts is modelled at once and every
    # output carries a ``base_year`` key column (one scan, shared shuffles).
    all_base_years: bool = False

    # Literal-profile switches (False/None means the standard behaviour).
    share_over_grid_rows: bool = False  # ms denominator counts an exporter n_ik times
    mirror_trade_balance: bool = False  # tb against imports partners report from i
    tariff_mean_over_grid_rows: bool = False  # t_k weights exporter i by n_ik
    market_base_over_grid_rows: bool = False  # m_jk base is n_jk * v_jk
    repeated_supply_rows: bool = False  # row_weight = n_ik * max(1, tariff rows)
    supply_without_balance: bool = False  # ease and potential use ms instead of tb * ms
    row_level_ease: bool = False  # ease = v_ijk / sum(w * ms * demand) per row
    unrealized_against_model: bool = False  # subtract capped v_ijk, not recorded trade
    observed_all_records: bool = False  # recorded trade: every record of any year

    tariff_scale: float = 1.0  # multiply stored tariffs by this (0.01 for percentages)
    # Lookups with at most this many rows are broadcast; larger ones are shuffled.
    broadcast_max_rows: int = 1_000_000
    # Target number of candidate-grid rows per task when the grid is expanded.
    grid_rows_per_partition: int = 2_000_000

    @property
    def profile(self) -> str:
        return "literal" if self.row_level_ease else "standard"

    @property
    def lookup_year(self) -> int:
        return self.base_year if self.lookup_base_year is None else self.lookup_base_year

    @property
    def scope(self) -> list[str]:
        """Key columns that separate independent model runs inside one plan."""
        return ["base_year"] if self.all_base_years else []

    def with_years(self, base_year: int, target_year: int | None = None) -> "ModelConfig":
        return replace(self, base_year=base_year, target_year=target_year or self.target_year)


def standard(**overrides) -> ModelConfig:
    """Grain-corrected model (default)."""
    return replace(ModelConfig(), **overrides)


def literal(**overrides) -> ModelConfig:
    """The original SQL's formulas as written."""
    cfg = ModelConfig(
        share_over_grid_rows=True,
        mirror_trade_balance=True,
        tariff_mean_over_grid_rows=True,
        market_base_over_grid_rows=True,
        repeated_supply_rows=True,
        supply_without_balance=True,
        row_level_ease=True,
        unrealized_against_model=True,
        observed_all_records=True,
    )
    return replace(cfg, **overrides)
