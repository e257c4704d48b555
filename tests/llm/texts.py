"""Synthetic test texts and reference implementations for validating the operators."""

import random
import re
import string
import zlib

from pyspark.sql import DataFrame, SparkSession

from trug.sources.tables import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two\twords ",
    "ÉTÉ été e\u0301te\u0301 İstanbul ΟΔΟΣ ﬁne J\u030c",
    "no\u00a0break\u2003spaces\x1cand\x85controls \0 here",
    "漢字かな交じり文、句読点。 🙂🙂 \U0001f9ff",
    "it's <|endoftext|> <|ENDOFTEXT|> a<|startoftext|>b <s> </s> <unk> <0x41> ▁▁marks▁",
    "a" * 700 + " " * 70 + "=" * 90,
    "same line\nsame line\n\n \nsame line \n \n#1 | $2 & <3> 100%*",
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()


def documents(spark: SparkSession, texts, ids=None) -> DataFrame:
    ids = range(len(texts)) if ids is None else ids
    return create_local_dataframe(
        spark, zip(ids, texts), "doc_id LONG, text STRING"
    ).coalesce(2)


def label_table(spark: SparkSession, labels) -> DataFrame:
    return create_local_dataframe(spark, labels, "doc_id LONG, label INT").coalesce(1)


def random_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Apply up to ``num_edits`` random insertions, deletions or replacements to a copy of words."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return words


def corrupt_text(rng: random.Random, words: list[str]) -> str:
    """Generate low-quality text using one of four randomly chosen corruption patterns."""
    return rng.choice(
        [
            " ".join(f"{word}###" for word in words),
            " ".join(f"{word.upper()}!!" for word in words),
            " | ".join(words),
            " ".join(word for word in words[: len(words) // 8] for _ in range(8)),
        ]
    )


def labelled_texts(seed: int, count: int) -> tuple[list[str], list[int]]:
    """Generate texts and quality labels, with every fourth text corrupted and labelled 0."""
    rng = random.Random(seed)
    labels = [int(i % 4 > 0) for i in range(count)]
    word_lists = [random_words(rng, rng.randint(60, 300)) for _ in labels]
    texts = [
        " ".join(words) if is_clean else corrupt_text(rng, words)
        for words, is_clean in zip(word_lists, labels)
    ]
    return texts, labels


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(_LOWER))


def in_held_out_fold(doc_id: int, num_folds: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % num_folds == 2
