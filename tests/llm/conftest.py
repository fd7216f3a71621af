import os

import pytest

# Texts with white space of every kind, marks that combine, signs, digits, special strings,
# a long unbroken word, empty and null rows; all made up for the tests.
ODD_TEXTS = [
    "", " ", "   ", "a", " a", "a  b", "a   b ", "one two\nthree\n\n four\t five  \n", None,
    "it's they'RE we'll 'tis", "x<|endoftext|>y  <|startoftext|> z", "été ΑΣ Σας İI",
    "aaaa aaaaa aaaaaaa " + "ab" * 700 + "a" * 333, "naïve — 東京 12345 ½ 🙂🙂 ##!!", "a b  c　 d",
    "tail ", "\x1c a\x85b", "  leading", "word " * 300, "ÀÉ ﬁ ß ́x", "\r\n\r\n  x", "a \n b",
]


@pytest.fixture(scope="session")
def odd_texts():
    return list(ODD_TEXTS)


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def spark():
    import tempfile

    from pyspark.sql import SparkSession

    session = (SparkSession.builder.master("local[8]").appName("corpus-tests")
               .config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC").getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="picforge-tests-"))
    return session


@pytest.fixture(scope="session")
def documents(spark):
    """A function that builds a documents table from texts, ids counted from 0."""
    def build(texts, **more):
        rows = [(i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string")
    return build
