"""Byte-level BPE encoding and decoding by recursive queries in DuckDB, one database per task.

A text is split by ``PATTERN``.  Each distinct piece becomes rows of (piece, position, token), one
for each byte at first.  The recursive query joins neighbouring tokens to the merge table and
contracts the leftmost pair of lowest rank of every piece, until no pair of it can merge.  Decoding
joins tokens to their bytes and concatenates these in order of position.  A piece repeats often, so
a task keeps what it has already encoded, up to ``KEPT_PIECES``.

Null and empty texts have no tokens.  Any text decodes to its own UTF-8 bytes.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorlake.llm.text import Words, flat_words, map_arrow, pieces
from mirrorlake.tables import read_table

#: The public split pattern of the 50k byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT = regex.compile(PATTERN).findall
KEPT_PIECES = 600_000
PIECES_AT_ONCE = 20_000
#: Bytes from which a piece is merged by ``ENCODE_LONG``.
LONG_PIECE = 100

#: A row is a token, with the next one of its piece. Each round merges one pair of every live piece:
#: ``gone`` is the position that the merged pair's right token leaves.
ENCODE = """
WITH RECURSIVE parts(piece, pos, tok, nxt, nxt_pos, live) AS (
  SELECT piece, pos, tok, nxt, nxt_pos, true FROM seed
  UNION ALL
  (WITH best AS MATERIALIZED (
     SELECT piece, min(merged << 32 | pos) AS best, arg_min(nxt_pos, merged << 32 | pos) AS gone
     FROM parts LEFT JOIN merges ON pair = tok << 20 | nxt WHERE live GROUP BY piece),
   change AS (
     SELECT b.piece, best >> 32 AS merged, best & 4294967295 AS hit, gone, p.nxt AS after, p.nxt_pos AS after_pos
     FROM best b LEFT JOIN (SELECT piece, pos, nxt, nxt_pos FROM parts WHERE live) p ON b.piece = p.piece AND b.gone = p.pos)
   SELECT p.piece, pos, CASE WHEN pos = hit THEN merged ELSE tok END,
     CASE WHEN pos = hit THEN after WHEN nxt_pos = hit THEN merged ELSE nxt END,
     CASE WHEN pos = hit THEN after_pos ELSE nxt_pos END, merged IS NOT NULL
   FROM parts p JOIN change c ON p.piece = c.piece WHERE live AND (gone IS NULL OR pos <> gone)))
SELECT piece, pos, tok FROM parts WHERE NOT live
"""
#: For long unbroken runs: a round merges every place of the lowest pair, from the left, unless the
#: merged token could next join a neighbour at a lower rank (``alone``); then only the first place.
ENCODE_LONG = """
WITH RECURSIVE parts(piece, pos, tok, live) AS (
  SELECT piece, pos, tok, true FROM long_seed
  UNION ALL
  SELECT piece, pos, CASE WHEN hit THEN best ELSE tok END, best IS NOT NULL
  FROM (SELECT *, lag(hit) OVER (PARTITION BY piece ORDER BY pos) AS eaten
    FROM (SELECT *, coalesce(merged = best AND CASE WHEN alone THEN pos = min(pos) OVER (PARTITION BY piece, merged)
        ELSE row_number() OVER (PARTITION BY piece, merged, run ORDER BY pos) % 2 = 1 END, false) AS hit
      FROM (SELECT *, min(merged) OVER (PARTITION BY piece) AS best,
          row - row_number() OVER (PARTITION BY piece, merged ORDER BY pos) AS run
        FROM (SELECT piece, pos, tok, lead(tok) OVER one AS nxt, row_number() OVER one AS row
          FROM parts WHERE live WINDOW one AS (PARTITION BY piece ORDER BY pos)) t
        LEFT JOIN merges ON pair = (tok << 20) | nxt)))
  WHERE eaten IS DISTINCT FROM true)
SELECT piece, pos, tok FROM parts WHERE NOT live
"""
DECODE = """
SELECT string_agg(hex, '' ORDER BY pos)
FROM tokens JOIN vocabulary USING (tok) GROUP BY piece ORDER BY piece
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary file (base64 token and rank a line): a fixed table of some 50,000 tokens."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder:
    """Encodes and decodes pieces in a DuckDB database, open while in use, and keeps what it has seen.

    Token ids of all known pieces stand in ``ids``, those of piece ``k`` from ``id_starts[k]`` on;
    ``raw`` and ``raw_starts`` hold the decoded bytes likewise.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.byte_tokens = np.array([ranks[bytes([b])] for b in range(256)])
        merges, revised = [], set()
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    merges.append((left << 20 | right, rank))
                revised.update(part for part in (left, right) if part is not None and part > rank)
        pairs, merged = np.array(merges or [(0, 0)][:0], dtype="int64").reshape(-1, 2).T
        self.fixed = {"merges": {"pair": pairs, "merged": merged, "alone": np.isin(merged, list(revised))},
                      "vocabulary": {"tok": np.array(list(ranks.values())), "hex": [token.hex() for token in ranks]}}
        self.forget()

    def __enter__(self) -> Encoder:
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        for name, columns in self.fixed.items():
            self._table(name, **columns)
        return self

    def __exit__(self, *_) -> None:
        self.db.close()
        pa.default_memory_pool().release_unused()

    def _table(self, name: str, **columns) -> None:
        self.db.register("incoming", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM incoming")
        self.db.unregister("incoming")

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.id_starts = np.zeros(0, "int32"), np.zeros(1, "int64")
        self.raw, self.raw_starts = np.zeros(0, "uint8"), np.zeros(1, "int64")

    def learn(self, new: list[str]) -> None:
        """Encode pieces not seen before, and decode their ids."""
        data = [piece.encode() for piece in new]
        tokens = [[self.ranks[d]] if d in self.ranks else self.byte_tokens[np.frombuffer(d, "uint8")] for d in data]
        lengths = np.fromiter(map(len, tokens), "int64", len(tokens))
        tok, ends = np.concatenate(tokens).astype("int64"), np.repeat(lengths, lengths)
        piece = np.repeat(np.arange(len(new)), lengths)
        pos = np.arange(len(tok)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        last = pos == ends - 1
        for name, own in (("seed", ends <= LONG_PIECE), ("long_seed", ends > LONG_PIECE)):
            self._table(name, piece=piece[own], pos=pos[own], tok=tok[own], nxt=pa.array(np.append(tok[1:], 0)[own], mask=last[own]),
                        nxt_pos=pa.array(pos[own] + 1, mask=last[own]))
        self.db.execute(f"CREATE OR REPLACE TABLE tokens AS {ENCODE}")
        if (ends > LONG_PIECE).any():
            self.db.execute(f"INSERT INTO tokens {ENCODE_LONG}")
        found = self.db.execute("SELECT piece, tok FROM tokens ORDER BY piece, pos").fetchnumpy()
        decoded = [bytes.fromhex(row[0]) for row in self.db.execute(DECODE).fetchall()]
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.ids = np.append(self.ids, found["tok"].astype("int32"))
        self.id_starts = np.append(self.id_starts, self.id_starts[-1] + np.cumsum(np.bincount(found["piece"], minlength=len(new))))
        self.raw = np.append(self.raw, np.frombuffer(b"".join(decoded), "uint8"))
        self.raw_starts = np.append(self.raw_starts, self.raw_starts[-1] + np.cumsum(list(map(len, decoded))))

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Token ids of every text, and the bytes these decode to."""
        units = spaced_units(texts)
        split = list(map(SPLIT, units.vocabulary.to_pylist()))
        if len(self.known) > KEPT_PIECES:
            self.forget()
        # In order of length, so that few calls need the many rounds of long pieces.
        new = sorted((piece for piece in dict.fromkeys(chain.from_iterable(split)) if piece not in self.known), key=len)
        for at in range(0, len(new), PIECES_AT_ONCE):
            self.learn(new[at:at + PIECES_AT_ONCE])
        bounds = np.concatenate([[0], np.cumsum(np.fromiter(map(len, split), "int64", len(split)))])
        codes = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), "int64", bounds[-1])
        ids = _joined(*_joined(self.ids, self.id_starts, codes, bounds), units.codes, units.starts)
        raw = _joined(*_joined(self.raw, self.raw_starts, codes, bounds), units.codes, units.starts)
        return pa.ListArray.from_arrays(ids[1].astype("int32"), ids[0]), pa.BinaryArray.from_buffers(
            pa.binary(), len(texts), [None, pa.py_buffer(raw[1].astype("int32")), pa.py_buffer(raw[0])])


def spaced_units(texts: pa.Array) -> Words:
    """Every text cut before each run of white space that starts with a blank or a line break.

    No match of ``PATTERN`` reaches over such a cut, so the distinct units can be split alone.
    """
    mark = next((c for c in map(chr, range(0xFDD0, 0xFDF0)) if not pc.any(pc.match_substring(texts, c)).as_py()), None)
    if mark is None:  # texts that hold every such character stay whole
        return flat_words(pa.array([[text] for text in texts.to_pylist()], pa.list_(pa.string())))
    rough = pc.match_substring_regex(texts, pattern=r"[\s\pZ\x{85}\x{0B}][ \n]")
    marked = pc.replace_substring(pc.replace_substring(texts, " ", mark + " "), "\n", mark + "\n")
    if pc.any(rough).as_py():  # runs of white space stay whole
        marked = pc.replace_with_mask(marked, rough, pc.replace_substring_regex(
            texts.filter(rough), pattern=r"([^\s\pZ\x{85}\x{0B}])([ \n])", replacement=rf"\1{mark}\2"))
    return flat_words(pc.split_pattern(marked, pattern=mark))


def _joined(values: np.ndarray, starts: np.ndarray, codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For lists of codes: the values of all their codes one after another, and where each list begins."""
    lengths = np.diff(starts)[codes]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return values[np.arange(ends[-1]) + np.repeat(starts[codes] - ends[:-1], lengths)], ends[bounds]


@lru_cache(maxsize=1)
def _encoder(ranks_file: str, shared) -> Encoder:
    """One for each worker process, which Spark uses for many tasks."""
    return Encoder(shared.value)


def encode(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id``, the token ``ids`` of the whole text, and ``decoded``, the bytes these ids stand for."""
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))

    def run(batches):
        with _encoder(ranks_file, shared) as encoder:
            for piece in pieces(batches):
                ids, decoded = encoder.encode(pc.fill_null(piece.column("text"), ""))
                yield pa.record_batch({"doc_id": piece.column("doc_id"), "ids": ids, "decoded": decoded})

    return map_arrow(docs, ["doc_id", "text"], run, "doc_id long, ids array<int>, decoded binary")


def default_ranks() -> str:
    """The 50k vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_digests(spark: SparkSession, folder: str, ranks_file: str | None = None) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the text these decode to."""
    encoded = encode(read_table(spark, folder, "documents"), ranks_file or default_ranks())
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
