from tradelens.plans import jobs
from tradelens.sources import sinks
from tradelens.sources.mixed_layouts import read_report_files, read_report_files_stream, report_file_check
from tradelens.streaming.ingest import ingest_report_files

# Report files made up for the test.
HEADER = "RefYear,ReporterDesc,FlowDesc,PartnerDesc,CmdCode,PrimaryValue\n"
FILES = {
    "plain.csv": HEADER + "2021,Côte,Export,Norland,010121,5\n2021,Côte,Export,World,010121,5\n",
    "moved.csv": "Note,PrimaryValue,CmdCode,PartnerDesc,FlowDesc,ReporterDesc,RefYear,RefYear\r\n"
    + '"a, ""b""\r\nc",7,010121,"Bay, East",Export,Sund,2020,1999\r\n\r\nx,,010121,Norland,Export,Sund,2020\r\n',
    "short.csv": HEADER + "2021,Sund,Export\n",
    "lacking.csv": "RefYear,ReporterDesc,FlowDesc,CmdCode,PrimaryValue\n2021,Sund,Export,010121,5\n",
    "empty.csv": "\n",
}


def write(folder, names):
    for name in names:
        (folder / name).write_bytes(FILES[name].encode("latin-1"))


def test_files_are_checked_before_loading(spark, tmp_path):
    write(tmp_path, FILES)
    files = read_report_files(spark, str(tmp_path))
    found = {r.source_file.split("/")[1]: tuple(r)[1:] for r in report_file_check(files.unionByName(files)).collect()}
    assert found == {
        "plain.csv": ("", True, 2, 1),
        "moved.csv": ("", True, 2, 1),
        "short.csv": ("", True, 1, 0),
        "lacking.csv": ("PartnerDesc", False, 1, 0),
        "empty.csv": ("RefYear,ReporterDesc,FlowDesc,PartnerDesc,CmdCode,PrimaryValue", False, 0, 0),
    }


def test_checked_lines_add_up_to_the_load(spark, sf_small):
    checked = jobs.report_file_check(spark, sf_small).collect()
    assert all(r.n_kept <= r.n_lines for r in checked)
    assert sum(r.n_kept for r in checked) == jobs.load_mixed_layouts(spark, sf_small).count() > 0


def test_repeated_batch_and_name_are_not_loaded_again(spark, tmp_path):
    """A batch whose writes were cut off runs again; a name delivered later doesn't count."""
    landing, target = tmp_path / "downloads", str(tmp_path / "out")
    landing.mkdir()
    write(landing, ["plain.csv"])
    for checkpoint in ("first", "again"):  # a new checkpoint repeats the batch with the same number
        ingest_report_files(read_report_files_stream(spark, str(landing)), target, str(tmp_path / checkpoint))
    assert sinks.read_staged(spark, f"{target}/staged").count() == 1
    (landing / "plain.csv").write_bytes(FILES["plain.csv"].replace(",5", ",6").encode("latin-1"))
    (landing / "other.csv").write_bytes(FILES["plain.csv"].replace(",5", ",8").encode("latin-1"))
    ingest_report_files(read_report_files_stream(spark, str(landing)), target, str(tmp_path / "again"))
    assert sorted(r.value for r in sinks.read_staged(spark, f"{target}/staged").collect()) == [5.0, 8.0]
