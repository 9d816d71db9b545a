"""Test helpers for building synthetic text and edge-case rows that every operator must handle."""

import random

from tests.rows import make_df

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi ta nu se ra po ki le".split(),
    "bb": "sch ung er ein ch ber lich au ver ge".split(),
    "cc": "ция про ст ов на ль ко ем ра ти".split(),
}


def generate_text(num_words, seed, language="aa"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(spark, texts, lang="aa", source="web"):
    """Create a DataFrame with one document per text and sequential IDs starting at 0."""
    return make_df(
        spark,
        DOCUMENTS,
        [
            (i, text, lang, source, text and len(text) or 0)
            for i, text in enumerate(texts)
        ],
    )


def with_clashing_columns(df, *names):
    """Add sentinel columns to test name collisions, using ``names`` plus names that could break any query."""
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in ("_0", "a.b", "result", *names))
    )


def collect_by_id(df, *columns, key="doc_id"):
    rows = df.select(key, *columns).collect()
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def reference_components(ids, edges):
    """Map each ID to the minimum ID in its connected component using naive label propagation."""
    roots = {node: node for node in ids}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots
