import random

import pytest

SCHEMA = "doc_id long, text string, note string"


@pytest.fixture(scope="session")
def odd_rows():
    """Rows (doc_id, text, note) made up for the tests: nulls, empty, long and repeated texts, odd white space."""
    pick = random.Random(3)
    words = [f"w{i}é" for i in range(60)]
    rows = [(i, " ".join(pick.choices(words, k=pick.choice([1, 5, 40]))), None) for i in range(60)]
    rows += [(100 + i, "the same text\twith  a tab", "copy") for i in range(40)]
    rows += [(200, "the same text with a\n tab", None), (201, None, "x"), (202, "", None), (203, " ", None), (204, "\n", "x")]
    rows += [(205, " ".join(pick.choices(words, k=40_000)), "long"), (206, "a  b 　 c  d ", None), (207, "a\x0b\x1cb<|endoftext|> c", None),
             (208, "He said, so.\nThen two.\n\nIt's 3., a.b., (x). end.", None)]
    pick.shuffle(rows)
    return rows


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
