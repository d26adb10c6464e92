import pytest
from pyspark.sql import functions as F

#: Made-up rows for the tests: white space, odd characters, repeated and missing values.
TEXTS = [
    (1, "The cat sat on the mat. The cat sat on the mat. It was warm."), (2, None), (3, ""), (4, " \t\n "), (4, " \t\n "),
    (5, "Ça va ? L'été arrive déjà, n'est-ce pas"), (6, "a<|endoftext|>b  c\n\nd"), (7, "x" * 30_000), (8, "word " * 20_000),
    (None, "no id here, only a text of some words"), (9, "中文 文本 و نص é́ \x1c ok"), (10, "one two three four five six seven eight nine ten eleven"),
    (11, "ONE TWO three four five six seven eight nine ten eleven"), (12, "12345 !!! ---"),
]


@pytest.fixture(scope="module")
def odd(spark):
    """Documents with odd rows and columns whose names clash with results."""
    rows = spark.createDataFrame(TEXTS, "doc_id long, text string")
    return rows.withColumns({"score": F.lit("mine"), "label": F.lit(None).cast("int"), "found": F.lit(1), "lang": F.lit(None).cast("string"), "shard": F.lit(7)})


@pytest.fixture(scope="module")
def none(odd):
    """The same columns without a row."""
    return odd.where("false")


@pytest.fixture(scope="module")
def no_labels(spark):
    return spark.createDataFrame([], "doc_id long, quality int, toxic int")
