import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def vocabulary():
    """The path of a vocabulary file, by its name."""
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table of texts, with ids from 0 on."""
    def make(*texts, lang=None):
        return spark.createDataFrame(
            [(i, t, lang, "web", len(t or "")) for i, t in enumerate(texts)], SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Texts that are easily got wrong, made up for the tests."""
    return [None, "", " ", "\n\n\t", "a", "a" * 100_000, "word " * 20_000, "Grüße aus KÖLN, it's 12 o'clock",
            "漢字かな交じり文" * 50, "école ́x", "\x00\x1f\x85  ", "👩‍👩‍👧 🙂", "ΑΣ ς İ ß ﬁ ½",
            "<|endoftext|> a<|startoftext|>b", "line\r\nline", "same text", "same text"]
