"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

DOCS_SCHEMA = "doc_id long, text string"


def generate_text(
    seed: int, n_words: int, syllables: str = "ba ke lo mi nu ré so tü vi za"
) -> str:
    """Generate random text in which word 5-grams are very unlikely to repeat."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 5))) for _ in range(n_words)
    )


def edited(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced by new ones."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_edge_case_corpus() -> list[tuple[int | None, str | None]]:
    """Build a shuffled corpus with duplicate texts and rows, shared and repeated passages, nulls, blanks and a reused ID."""
    passage = generate_text(1, 60)
    other_passage = generate_text(2, 45)
    rows = [
        (-5, f"{generate_text(3, 10)} {passage}"),
        (2**62, f"{passage}\n\t{generate_text(4, 30)}  {other_passage}"),
        (7, passage),
        (8, passage.upper()),
        (9, f"{other_passage} {other_passage} {other_passage}"),
        (10, None),
        (11, ""),
        (12, " \n\x0b\x0c\r\t"),
        (13, "two words"),
        (14, "Two  WORDS"),
        (15, "a " * 300),
        (16, "a " * 90 + "é" * 200),
        (17, "x" + "é" * 120 + "è"),
        (18, "\x00" * 70),
        (19, "\x00" * 50),
        (20, generate_text(5, 40)),
        (20, generate_text(5, 40)),
        (21, f"{generate_text(6, 25)} {passage}"),
        (21, f"{other_passage} {generate_text(7, 35)}"),
        (None, passage),
        (None, None),
        *[(100 + n, edited(passage, n, n % 4)) for n in range(30)],
        *[
            (
                200 + n,
                f"{generate_text(n + 50, 8)} a line that all of these texts have {generate_text(n, 7)}",
            )
            for n in range(30)
        ],
    ]
    random.Random(0).shuffle(rows)
    return rows


def reference_components(node_ids, edges) -> dict:
    """Map each node ID to the smallest ID in its connected component."""
    components = {node_id: {node_id} for node_id in node_ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node_id: min(component) for node_id, component in components.items()}


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset for order-insensitive comparison."""
    return Counter(map(tuple, rows))


def with_clashing_columns(df, *extra_names):
    """Add columns whose names collide with the operators' temporary columns, plus any in ``extra_names``."""
    column_names = [
        "id",
        "doc",
        "variant",
        "_variant",
        "spans",
        "_spans",
        "_fields",
        "digest",
        "row",
        "rank",
        "a.b",
        *extra_names,
    ]
    return df.withColumns({name: F.lit("extra") for name in column_names})
