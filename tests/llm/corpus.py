"""Helpers for building small synthetic corpora. Words are generated from random syllables."""

import random
import re

import numpy as np
import pyarrow as pa

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = "an ber co da el fi go hu in ja ko lu mé no or pa ri so".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two  spaces,\ttab\r\nand A LINE.  ",
    "it's WE'RE l'été 'tis 12 3.5 a.b.c... ?!",
    "no\u00a0break\u2003space\u0085next \x1c\x00nul",
    "cafe\u0301 \u0301alone J\u030c İSTANBUL ΟΔΟΣ ẞß ﬁn Àà. Íí, ÿ!",
    "日本語のテキスト 🙂👩‍👩‍👧 \ufffd \U0010ffff",
    "a<|endoftext|>b <|startoftext|>. <|ENDOFTEXT|> <s> </s> <unk> <0x41>",
    "sign\u2581 \u2581\u2581 of a space",
    " " * 15 + "x" + " " * 16 + "y" + " " * 47,
    "ab" * 3000,
]


def generate_text(num_words: int, seed: int, syllables=SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text: str, positions, seed: int = 0) -> str:
    """Return ``text`` with the words at ``positions`` replaced by placeholders."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering edge-case texts, a very long text, a duplicate row, two texts with one ID and a null ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(30_000, 1)]))
    return [
        *rows,
        (50, generate_text(60, 2)),
        (50, generate_text(60, 2)),
        (51, generate_text(60, 3)),
        (51, generate_text(70, 4)),
        (None, generate_text(60, 5)),
    ]


def make_documents_table(rows) -> pa.Table:
    """Build an Arrow table of documents from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` tuples."""
    docs = [(*row, "en", "web")[:4] for row in rows]
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, (*row, row[1] and len(row[1]) or 0))) for row in docs],
        SCHEMA,
    )


def make_documents_df(spark, rows, clashing=()):
    """Build a documents DataFrame with an extra string column for each name in ``clashing``."""
    return spark.createDataFrame(make_documents_table(rows)).selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in clashing)
    )


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()
