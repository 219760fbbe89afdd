import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up documents: nulls in every column, empty and long texts, repeats, and columns named like results."""
    prose = " ".join(f"the river bends past old mill number {i} and the road follows it" for i in range(12))
    rows = [
        (1, prose, "en", "a", "x"),
        (2, prose, "en", "a", "x"),
        (2, prose, "en", "a", "x"),
        (3, None, None, None, None),
        (4, "", "en", "b", "x"),
        (None, prose + " twice", "en", "b", "x"),
        (5, " \t\n ", "en", None, "x"),
        (6, "der alte weg führt über die brücke und durch das tal " * 400, "de", "c", "x"),
        (7, "Grüße aus dem Tal, die Brücke ist alt und der Weg ist weit. " * 3, "de", "c", "x"),
    ]
    schema = "doc_id long, text string, lang string, source string, kept string"
    return spark.createDataFrame(rows, schema).withColumns({"quality": F.lit(1), "size": F.lit(2)})
