"""tradelens: export-potential analytics for international trade data on Apache Spark."""

from tradelens.config import ModelConfig, literal, standard

__all__ = ["ModelConfig", "literal", "standard"]
