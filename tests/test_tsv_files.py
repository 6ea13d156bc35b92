"""Raw export files: line numbers do not depend on how the files are split. All content is made up."""

from fixtures import AL, HEADER, MEI, SMALL_FILE, ZOE, export_lines
from ledgerloom import jobs
from ledgerloom.plans.load import ExportLoad
from ledgerloom.sources.exports import read_tsv_exports

FILES = {"a.tsv": SMALL_FILE, "b.tsv": [HEADER, MEI + "\r", "", ""] + [AL, ZOE] * 40, "c.tsv": [HEADER]}


def _write(folder):
    for name, lines in FILES.items():
        (folder / name).write_bytes("".join(line + "\n" for line in lines).encode())


def test_lines_keep_their_place_in_files_read_in_many_splits(spark, tmp_path):
    _write(tmp_path)
    want = {(name, i + 1, text) for name, lines in FILES.items() for i, text in enumerate(lines)}
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in (usual, "700b"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            rows = [tuple(r) for r in read_tsv_exports(spark, str(tmp_path)).collect()]
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
        assert len(rows) == len(want) and set(rows) == want


def test_load_of_files_equals_load_of_their_lines(spark, tmp_path):
    (tmp_path / "in").mkdir()
    _write(tmp_path / "in")
    got = jobs.load_tsv_files(spark, str(tmp_path / "in"), str(tmp_path / "store"))
    want = ExportLoad(export_lines(spark, FILES)).fact_order_detail
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
