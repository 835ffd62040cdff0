"""Small test corpora and helpers. All text is synthetic."""

import random
from collections.abc import Iterable
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallygate.llm.tokens import Encoding
from tests.support import make_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
WORDS = [
    "".join(parts)
    for parts in product(["ba", "ke", "li", "mo", "nu", "rö", "sa"], repeat=4)
]
# Column names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = """count row features score score_features key found lines numbers overlap more label
    prediction probability rawPrediction kept content salt duplicate_id sketch length piece start
    rule host domain payload digest original n_lines frequent word""".split()


def generate_text(num_words: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=num_words))


def edited(text: str, num_edits: int, seed: int) -> str:
    """Return the text with ``num_edits`` words replaced at random."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = rng.choice(WORDS)
    return " ".join(words)


LONG_TEXT = generate_text(150_000, seed=-1)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (5, "ÄÖ 茶\u00a0😀 \x00 <|endoftext|> İ"),
    (6, "a repeated row of words"),
    (6, "a repeated row of words"),
    (7, "the first text under one id"),
    (7, "and another, quite unlike it"),
    (None, "a row without any id"),
    (None, None),
    (-(2**63), LONG_TEXT),
]


def documents(rows: Iterable[tuple]) -> DataFrame:
    return make_dataframe(DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, "with.dot and space"]}
    )


def reference_token_ids(
    texts: Iterable[str | None], encoding: Encoding
) -> list[list[int]]:
    """Encode each text directly with the tokenizer and append the EOS token ID."""
    tokenizer = Tokenizer.from_file(encoding.path)
    encoded = (tokenizer.encode(text or "", add_special_tokens=False) for text in texts)
    return [[*tokens.ids, encoding.end_id] for tokens in encoded]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()
