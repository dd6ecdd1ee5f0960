"""Small test corpora and helpers. All text, including the abusive examples, is synthetic."""

import random
import struct
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from procedure_costs.llm.queries import WORD_TOKENIZER_FILE, get_tokenizer_path

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row key digest place spans kept score start length ids shard size count node target end a.b".split()


def generate_text(seed, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = "an be cho dé en fu ga hi jo kü la mo ni or pa qui re st to vi".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_DOCS = [
    (1, generate_text(1, 120)),
    (1, generate_text(1, 120)),
    (2, generate_text(1, 120)),
    (3, generate_text(2, 90)),
    (3, generate_text(3, 90)),
    (None, generate_text(4, 90)),
    (None, None),
    (4, None),
    (5, ""),
    (6, " \t\r\n "),
    (7, "one"),
    (
        8,
        "It's   ΟΔΟΣ İ é ́ J̌ 12345 don't!!, \x00\x1c x 🙂 漢字 <|endoftext|>a<|startoftext|>\n\n",
    ),
    (9, "a" * 3_000),
    (-(2**63), generate_text(5, 30_000)),
    (2**63 - 1, "last of all"),
]


def documents(spark, rows, num_partitions: int = 3):
    """Build a DataFrame from (doc_id, text) rows, adding partly null columns with conflicting names."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    extra_col = pa.array(
        [None if doc_id is None or doc_id % 2 else "extra" for doc_id, _ in rows],
        pa.string(),
    )
    return spark.createDataFrame(
        pa.table(columns | dict.fromkeys(CONFLICTING_COLUMNS, extra_col))
    ).repartition(num_partitions)


def collect_unchanged_rows(result, docs) -> list[tuple]:
    """Assert that `result` contains only unmodified input rows and return their (doc_id, text) pairs."""
    rows = result.collect()
    assert result.dtypes == docs.dtypes and set(rows) <= set(docs.collect())
    return [(row.doc_id, row.text) for row in rows]


def read_sample_rows(data_dir: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def reference_token_ids(text: str | None, name: str = WORD_TOKENIZER_FILE) -> list[int]:
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def reference_shingles(text: str | None) -> list[tuple]:
    words = (text or "").lower().split()
    return [tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))]
