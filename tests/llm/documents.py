"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cointide.sources.tables import literal_table

SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "ka": ["ka", "to", "mi", "ru", "shi", "no", "ya", "ke", "su", "ho"],
    "br": [
        "brum",
        "stag",
        "wolf",
        "dreck",
        "schön",
        "bär",
        "und",
        "ling",
        "pfad",
        "zug",
    ],
    "el": ["elle", "éau", "qui", "lon", "çe", "ette", "vou", "aix", "peu", "jé"],
    "ru": ["да", "нет", "мир", "ко", "ла", "вич", "сто", "ры", "бу", "же"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "two\u00a0joined words",
    "12 34 !? 56",
    "İSTANBUL Straße ÀB aB",
    "nul\x00and \x1c separators \x85 here\u2028too",
    "  leading and trailing  \n",
    "😀 emoji 👩\u200d👩\u200d👧 漢字かな ▁mark <|endoftext|> <s> </s>",
]

INTERNAL_COLUMN_NAMES = [
    *(
        "row",
        "doc_key",
        "text_key",
        "n_rows",
        "salt",
        "n_salts",
        "results",
        "node",
        "root",
        "size",
        "draw",
        "count",
    ),
    *(
        "digest",
        "fingerprint",
        "removed",
        "cuts",
        "first",
        "start",
        "group",
        "score",
        "N_TOKENS",
        "a.b",
        "number",
    ),
]


def generate_text(seed: object, n_words: int, language: str = "ka") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    return " ".join(
        word if i in positions else original
        for i, original in enumerate(text.split(" "))
    )


def split_into_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    return literal_table(spark, [(*row, None, None)[:4] for row in rows], SCHEMA)


def make_numbered_docs(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return documents(spark, enumerate(texts))


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(lit("own").alias(name) for name in INTERNAL_COLUMN_NAMES))


def assert_input_columns_preserved(rows: list, replaced: Sequence[str] = ()) -> None:
    assert rows and all(
        row[name] == "own"
        for row in rows
        for name in INTERNAL_COLUMN_NAMES
        if name.lower() not in replaced
    )


def collect_by_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
