"""Small synthetic test corpora, with text generated from random syllables."""

import random

SYLLABLES = {
    "north": ("sk", "vin", "tor", "ål", "gra", "und", "hj"),
    "south": ("la", "mi", "que", "ño", "ra", "bel", "chi"),
    "east": ("ка", "зо", "мир", "ту", "ле", "ны", "дра"),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "12 34 ?!",
    "a",
    "x" * 5000,
    "é🙂 \x00   漢字",
    "a b " * 30_000,
]


def words(count, seed, language="north"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(word_count, seed, language="north"):
    return " ".join(words(word_count, seed, language))


def replace_random_words(text, num_edits, seed):
    """Replace randomly chosen words in `text` with unique tokens."""
    rng, tokens = random.Random(seed), text.split()
    for edit in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"slip{seed}x{edit}"
    return " ".join(tokens)


def documents(spark, texts, ids=None):
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return spark.createDataFrame(rows, "doc_id long, text string")


def labels(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "doc_id long, label int")


def collect_column_by_id(df, column):
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[0])]


def expected_component_ids(num_nodes, edges):
    """Return the smallest node ID in each node's connected component."""
    component_ids = list(range(num_nodes))
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
