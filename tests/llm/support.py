"""Small synthetic corpora for tests."""

import random

import pyarrow.parquet as pq

from tests.support.tables import create_df

DOCS_SCHEMA = "doc_id long, text string"
# Names that the operators use for their internal columns.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "digest",
    "kept",
    "score",
    "n_tokens",
    "epoch",
    "domain",
    "node",
    "span",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "One",
    "  two   spaces  \n\n and ▁marks▁▁ ",
    "ÉCOLE école İstanbul ΟΔΟΣ straße ſ ŉ ǅ é ́x",
    "日本語のテキスト 한국어 😀👩‍👩‍👧 \U0010ffff",
    "nul\x00 controls\x1c\x1f\x7f\x85 nbsp\xa0line sep\x0b\x0c",
    "<s> </s> <unk> <0x41> <|endoftext|>a<|startoftext|> <|ENDOFTEXT|>",
    "it's we'll they'd 'S !'s ''t 12,345.6 ½ ² Ⅷ x_y",
    "code();\r\n    indented {\r\n" + " " * 70 + "\r\r\r",
]


def random_text(seed, n_words):
    """Generate a string of ``n_words`` random lowercase words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def edge_case_documents():
    """Return rows covering edge-case texts, a very long text, a null ID, a duplicate row and a duplicate ID."""
    long_text = random_text("long", 60_000) + "x" * 3000
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (50, long_text),
        (None, "no id"),
        (60, "twice"),
        (60, "twice"),
        (60, "same id"),
    ]


def create_documents_df(spark, rows, schema=DOCS_SCHEMA):
    """Create a multi-partition DataFrame with extra columns whose names conflict with internal columns."""
    padded = [(*row, *CONFLICTING_COLUMNS) for row in rows]
    return create_df(
        spark,
        padded,
        ", ".join([schema, *(f"`{name}` string" for name in CONFLICTING_COLUMNS)]),
    ).repartition(3)


def read_table_rows(folder, table_name, *columns):
    table = pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(table[name].to_pylist() for name in columns)))
