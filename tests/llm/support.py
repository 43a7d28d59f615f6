"""Small test corpora and related helpers. All text is synthetic."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that collide with the operators' internal columns, and some that need quoting.
CLASHING_NAMES = [
    *"row document digest keep_id group_size kept place line lines position dropped fingerprint group count".split(),
    *"origin size key range start end weight target taken owner version words removed token kind score _salt".split(),
    "a.b",
    "with space",
]

SYLLABLES = {
    "north": ["sk", "ø", "rn", "kj", "ar", "tt", "ul"],
    "south": ["la", "mi", "no", "ve", "ci", "ó", "pa"],
    "east": ["ра", "ни", "ко", "ст", "жу"],
}


def generate_text(rng: random.Random, word_count: int, lang: str = "south") -> str:
    """Generate random words in one of the synthetic languages."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(word_count)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def edge_case_rows() -> list[tuple]:
    """Return (id, text, lang, source) rows: nulls, blanks, exact and near duplicates, shared lines and a very long text."""
    rng = random.Random(1)
    base_text = generate_text(rng, 600)
    shared_line = generate_text(rng, 20)
    texts = [
        None,
        "",
        " \t\n",
        "12 ?!",
        "lami",
        "😀 lami nove\x00 ÉCOLE\r\n",
        generate_text(rng, 60_000, "north"),
    ]
    texts += [
        base_text,
        base_text,
        base_text.replace(" ", " \t"),
        base_text.upper(),
        f"{base_text} lapa",
        None,
    ]
    texts += [
        f"{generate_text(rng, 30)}\n{shared_line}\n{generate_text(rng, 5)}"
        for _ in range(8)
    ]
    lang_overrides = {6: "north", 8: None}
    return [
        (
            3 * index - 9,
            text,
            lang_overrides.get(index, "south"),
            [None, "web", "web", "books"][index % 4],
        )
        for index, text in enumerate(texts)
    ]


def documents_table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow table of documents from (id, text) rows, optionally followed by lang and source."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row, strict=False)) for row in rows]
    documents = [
        row | {"n_chars": None if row["text"] is None else len(row["text"])}
        for row in records
    ]
    return pa.Table.from_pylist(documents, DOCUMENT_SCHEMA)


def sorted_tuples(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def run_sql(sql: str, corpus_dir: str) -> pa.Table:
    """Run SQL in DuckDB against the documents and embeddings in ``corpus_dir``."""
    with duckdb.connect() as connection:
        for name in "documents", "embeddings":
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()
