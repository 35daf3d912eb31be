"""Synthetic documents and helpers for testing the corpus operators."""

import random

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Synthetic languages, each with its own set of syllables.
SYLLABLES = {
    "north": "sk ja vo rn ul fj ø bre".split(),
    "south": "la mi ció ra te nu ez ba".split(),
    "east": "ши ка но ве ру ть за".split(),
}

# Null, empty and blank texts, texts that are hard to normalize or split, and a duplicate row.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\u00a0\u2003"),
    (None, "A row without an id."),
    (5, "It's 12 o'clock;  we'll   SEE\n\n\tİstanbul, ΟΔΥΣΣΕΥΣ and Straße!"),
    (
        6,
        "e\u0301 é 日本語のテキスト 😀👩\u200d👩\u200d👧 \x00\x1c\x85 \ufeff\U0010ffff a\u1df8\u0316",
    ),
    (7, "before <|endoftext|>  <|startoftext|>after <|ENDOFTEXT|>"),
    (8, "The same row comes twice."),
    (8, "The same row comes twice."),
]


def generate_text(seed, num_words, language="north"):
    """Generate `num_words` random words in a synthetic language."""
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def documents(spark, rows, schema=DOCUMENT_SCHEMA):
    return spark.createDataFrame(rows, schema)


def with_conflicting_columns(df, *names):
    """Add extra columns whose names collide with those used by the operator under test."""
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in names))


def reference_components(ids, is_linked):
    """Return (id, degree, minimum id in its connected component, is that minimum) for each id."""
    neighbours = {
        doc_id: {other for other in ids if is_linked(doc_id, other)} - {doc_id}
        for doc_id in ids
    }
    component_ids = {}
    for start in sorted(ids):
        queue = [start]
        for node in queue:
            if node not in component_ids:
                component_ids[node] = start
                queue.extend(neighbours[node])
    return [
        (
            doc_id,
            len(neighbours[doc_id]),
            component_ids[doc_id],
            doc_id == component_ids[doc_id],
        )
        for doc_id in ids
    ]


def get_physical_plan(df):
    """Execute `df` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
