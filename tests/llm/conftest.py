import os

import pytest

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def texts():
    """Made-up texts with odd cases: null, empty, blank, repeats, many scripts and white space."""
    return [None, "", "   \n ", "one", "a a a a a a a a", "Don't  stop.\n\nNow\t we're here \x1c x",
            "naïve café 東京 🙂🙂 é", "x" * 3000, "word " * 2000, "<|endoftext|>a <|endoftext|>", " lead", "trail ",
            "12 345,67 $$$ ###", "a\r\nb c\u0085 d"]
