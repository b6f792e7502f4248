import os
import random

import pytest

# Made-up texts with what real ones seldom have: nothing, blanks, odd marks, one very long word.
ODD_TEXTS = [None, "", " \n\t ", "a", "É\x85x y", "x" * 50_000, "same words here " * 300, "same words here " * 300]


@pytest.fixture(scope="session")
def documents(spark):
    """Invented prose with copies, near copies, shared lines, and columns named like results."""
    draw = random.Random(5)
    words = ["".join(draw.choice("abcdeéo") for _ in range(draw.randint(1, 9))) for _ in range(400)]
    texts = list(ODD_TEXTS)
    for _ in range(120):
        lines = [" ".join(draw.choices(words, k=draw.randint(1, 30))) + "." for _ in range(draw.randint(1, 8))]
        texts.append("\n".join(lines))
    texts += [texts[20], texts[20] + " tail", texts[21].upper(), "A shared LINE of text\n" + texts[22], "a shared line of text "]
    rows = [(i * 3, text, "clash", "clash", i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_lines string, item string, kept long")


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.where("false")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
