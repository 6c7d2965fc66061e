"""Synthetic documents and helpers for the tests."""

import random

from pyspark.sql import functions as F

from ridemart.session import create_local_dataframe

SCHEMA = "doc_id long, text string, lang string, source string"

# Column names used by the operators, which could collide with input columns.
CONFLICTING_COLUMN_NAMES = set(
    "a b block bucket component_id copy count counts digest docs end epoch failed_rules ids keep_id"
    " kept level n_shingles n_tokens n_words name other part place position ranges rank removed row"
    " rows size start subject target turns uses value weight width _carry _range".split()
)

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu ré ñá öl".split()
_FUNCTION_WORDS = "the of and to in".split()


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate one line of random words, about a quarter of which are English function words."""
    return " ".join(
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text)`` rows with nulls, blanks, very long texts, and duplicate rows and IDs."""
    rng = random.Random(99)
    long_text = "\n".join(generate_text(rng, 30) for _ in range(1500))
    duplicate_text = generate_text(rng, 70)
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n\x0b\x0c\r "),
        (9003, None),
        (9004, long_text),
        (9005, long_text + " and more"),
        (9006, duplicate_text),
        (9006, duplicate_text),
        (9007, "a " + generate_text(rng, 60)),
        (9007, "z " + generate_text(rng, 60)),
        (None, duplicate_text),
        (-(2**63), "\x00" * 300),
        (2**63 - 1, "\x00" * 200 + "🚕" * 100),
        (9008, "語" * 400),
        (9009, "日本" + "語" * 300 + "\u00a0\u2003\x1c\x85"),
    ]


def make_corpus_df(spark, rows, clashing: bool = False):
    """Create a ``(doc_id, text, lang, source)`` DataFrame, padding missing fields with nulls."""
    docs_df = create_local_dataframe(
        spark, [(*row, None, None)[:4] for row in rows], SCHEMA
    )
    return with_conflicting_columns(docs_df) if clashing else docs_df


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit("x") for name in CONFLICTING_COLUMN_NAMES - set(df.columns)}
    )


def texts_by_id(rows) -> dict[int, str]:
    """Map each non-null ID to its text, in ID order. Duplicate IDs keep the text that sorts last."""
    id_text_pairs = ((row[0], row[1] or "") for row in rows if row[0] is not None)
    return dict(sorted(id_text_pairs))


def collect_by_doc_id(df) -> dict[int, tuple]:
    """Collect a mapping from ``doc_id`` to the remaining columns, asserting that IDs are unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: tuple(row)[1:] for row in rows}


def find_true_ranges(flags) -> list[tuple[int, int]]:
    """Return the maximal ``[start, end)`` ranges of consecutive true flags."""
    padded = [False, *flags, False]
    boundaries = [i for i in range(len(padded) - 1) if padded[i] != padded[i + 1]]
    return list(zip(boundaries[::2], boundaries[1::2]))


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
