import os

import pytest

ODD_TEXTS = [
    None, "", " ", "\n\n", "word", "two words", "a  b \n c\t", " leading and trailing ", "it's  don't\n\nwe'll ",
    "x" * 5000, "<|endoftext|> inside <|endoftext|>", "naïve café ñandú 漢字 🙂   nbsp", "NUL \x00 byte " * 30,
    "same line\nsame line\nsame line\nother", "### $$$ %%% &&&", "12 345 6.7",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up texts with nulls, repeated rows, repeated ids and clashing column names."""
    rows = [(i, t, "kept", 7, b"b") for i, t in enumerate(ODD_TEXTS)]
    rows += [(3, "another text under the same id", "x", None, None), rows[5], rows[5], (90, rows[9][1], None, 1, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n_words int, ids binary")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
