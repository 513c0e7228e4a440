"""Small synthetic corpora and pure-Python reference implementations of the operators."""

from tests.support import frame

# Extra input columns whose names collide with those the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "kept",
    "component",
    "size",
    "plan",
    "copy",
    "label",
    "row",
    "count",
    "seed",
)
CONFLICTING_COLUMN_NAMES += ("given_id", "known_as", "origin")
DOCUMENT_SCHEMA = "text string, doc_id long, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "!!!",
    "\x00",
    "İ ẞ \U0001f600 漢字",
    "a b c",
]


def documents(spark, rows):
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples.

    The result also has a column for each of ``CONFLICTING_COLUMN_NAMES``.
    """
    schema = ", ".join(
        [DOCUMENT_SCHEMA, *(f"{name} string" for name in CONFLICTING_COLUMN_NAMES)]
    )
    records = [
        (
            text,
            doc_id,
            *(*rest, None, None)[:2],
            None if text is None else len(text),
            *CONFLICTING_COLUMN_NAMES,
        )
        for doc_id, text, *rest in rows
    ]
    return frame(spark, records, schema)


def random_words(rng, count, vocab_size=50_000):
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def edited(rng, words, num_edits):
    words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return words


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
