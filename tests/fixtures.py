"""Small export files built in the tests. All names, places and products are made up."""

from __future__ import annotations

from ledgerloom.schema import EXPORT_FIELDS, EXPORT_LINES_SCHEMA

HEADER = "\t".join(EXPORT_FIELDS)

ZOE = "Zoe van Dam\t1 Quay, Unit 2\tDelft\tNetherlands\tWest\tTea;Rye;Tea\tDrinks;Bread;Drinks\tHot, cold;Loaves;Hot, cold\t2.5;2.05;2.5\t1;30;1\t20200301;20200131;20200301"
AL = "Al Poe\t9 Elm  Rd\tGhent\tBelgium\tWest\tJam;Tea\tSpreads;Drinks\tJars;Hot, cold\t4.25;2.5\t2;3\t20191231;20200401"
MEI = "Mei Lin\t3 Hill St\tOslo\tNorway\tNorth\tRye\tBread\tLoaves\t2.05\t10\t20200115"

# The small sales file: header, two customers, a blank line, a third customer.
SMALL_FILE = [HEADER, ZOE, AL, "", MEI]


def export_lines(spark, files: dict[str, list[str]]):
    """An export_lines frame from {file_name: [line text, ...]}, numbering lines from 1."""
    rows = [(name, i + 1, text) for name, texts in files.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, EXPORT_LINES_SCHEMA)
