"""SentencePiece encoding and decoding that also splits single giant texts over many tasks.

Byte-pair encoding looks sequential, but a split into pieces is the right one exactly when every two
neighbouring pieces would also be split that way on their own. So the encoding is a best path with weight
0 for allowed neighbours and minus infinity for all others, and paths can be computed in parallel:

1. A text longer than CHUNK characters is cut into chunks. The state at a cut is the piece that covers the
   character before it, written as (characters before the cut, characters after it).
2. Each chunk yields its transfer matrix: which state at its start can lead to which state at its end.
3. The matrices of neighbouring chunks are combined in groups (a product in the max-plus semiring, which is
   associative), and those of the groups fix one state per cut.
4. Each chunk is then encoded on its own between its two states, and the pieces are joined in order.

A text up to CHUNK characters is one chunk between two fixed states and is encoded where it lies, without
a shuffle. Results equal the SentencePiece library's encoding of the whole text.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import stored

CHUNK = 32_768
GROUP = 64      # neighbouring chunks whose matrices are combined by one task
MEMO = 50_000  # encoded words a task remembers before it starts afresh, some 30 MB

# White space never follows another character inside a piece, so texts fall apart before every blank run.
_SEGMENT = re.compile(r" *[^ ]+| +")

State = tuple[int, int]


def read_model(path: str | None = None) -> bytes:
    """A model file's bytes, which travel to the tasks with their code.

    Without a path it is ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def prepared(text: str | None) -> str:
    """``text`` as the model sees it: a blank in front, and U+2581, the model's sign for a blank, as one."""
    return " " + text.replace("▁", " ") if text else ""


class Encoder:
    """A loaded model with a memory of encoded words."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())
                  if not (self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i))]
        pieces = [p.replace("▁", " ") for p in pieces]
        if any(re.search(r"[^ ] ", p) for p in pieces):
            raise ValueError("the model has pieces that continue after white space")
        self.longest = max(map(len, pieces))
        self.joined = {p[k:k + 2] for p in pieces for k in range(len(p) - 1)}
        # Characters each id adds to the text: none for the later bytes of a character spelled in bytes.
        self.lengths = [int(int(self.library.id_to_piece(i)[3:5], 16) >> 6 != 2) if self.library.is_byte(i)
                        else len(self.library.id_to_piece(i)) for i in range(self.library.get_piece_size())]
        self.memo: dict[str, array] = {}

    def words(self, texts: list[str]) -> list[array]:
        """Ids of texts that each begin with a blank run or are empty."""
        segments = [_SEGMENT.findall(t) for t in texts]
        if len(self.memo) > MEMO:
            self.memo.clear()
        new = list({s for found in segments for s in found if s not in self.memo})
        # The library puts one blank before every text, which stands for the one taken off here.
        for s, ids in zip(new, self.library.encode([s[1:] or " " for s in new])):
            self.memo[s] = array("i", ids)
        if " " in new:
            self.memo[" "] = array("i", self.fragment(" "))
        out = []
        for found in segments:
            ids = array("i")
            for s in found:
                ids.extend(self.memo[s])
            out.append(ids)
        return out

    def fragment(self, text: str) -> list[int]:
        """Ids of a piece of text as they would be after a line feed, which no piece crosses."""
        return self.library.encode("\n" + text)[2:]

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Where the pieces of a fragment begin and end; the bytes of an unknown character count as one."""
        begins, at = [], 0
        for length in (self.lengths[i] for i in self.fragment(text)):
            if length:
                begins.append(at)
                at += length
        return list(zip(begins, [*begins[1:], at]))

    def breaks(self, text: str, k: int) -> bool:
        """Whether no piece can cover both sides of position ``k``."""
        return text[k - 1:k + 1] not in self.joined

    def leaving(self, text: str, start: int, cut: int) -> set[State]:
        """States at ``cut`` that the pieces from ``start`` on can lead to."""
        states = set()
        for end in range(cut, min(cut + self.longest, len(text) + 1)):
            begin = start + self.spans(text[start:end])[-1][0]
            if begin < cut:
                states.add((cut - begin, end - cut))
        return states

    def entering(self, text: str, cut: int, end: int) -> set[State]:
        """States at ``cut`` after which the text up to ``end`` continues with the next piece."""
        states = set()
        for before in range(1, min(cut, self.longest) + 1):
            length = self.spans(text[cut - before:end])[0][1]
            if length >= before:
                states.add((before, length - before))
        return states

    def transfer(self, text: str, start: int, end: int) -> set[tuple[State, State]]:
        """Allowed (state at ``start``, state at ``end``) of the chunk between them.

        ``text`` goes on for at least one piece on either side, unless it begins or ends there.
        """
        first = next((k for k in range(start + self.longest, end) if self.breaks(text, k)), None)
        if first is not None or start == 0 or end == len(text):
            last = next((k for k in range(end - 1, start, -1) if self.breaks(text, k)), start)
            enter = {(0, 0)} if start == 0 else self.entering(text, start, first or end)
            leave = {(0, 0)} if end == len(text) else self.leaving(text, last, end)
            if first is not None or (start == 0 and end == len(text)):
                return {(a, b) for a in enter for b in leave}
        pairs = set()
        stops = [end] if end == len(text) else range(end, min(end + self.longest, len(text) + 1))
        for before in ([0] if start == 0 else range(1, min(start, self.longest) + 1)):
            for stop in stops:
                spans = self.spans(text[start - before:stop])
                after = spans[0][1] - before
                begin = start - before + spans[-1][0]
                if (before == 0 or after >= 0) and begin < end:
                    pairs.add(((before, after) if before else (0, 0),
                               (0, 0) if end == len(text) else (end - begin, stop - end)))
        return pairs

    def between(self, text: str, start: int, end: int, enter: State, leave: State) -> array:
        """Ids of the pieces from the end of state ``enter`` to the end of state ``leave``."""
        text, skip = text[start - enter[0]:end + leave[1]], sum(enter)
        if text.startswith(" "):
            ids = self.words([text])[0]
        else:
            head = re.match(r"[^ ]*", text)[0]
            ids = array("i", self.fragment(head)) + self.words([text[len(head):]])[0]
        return ids[len(self.fragment(text[:skip])):] if skip else ids


class Decoder:
    """The bytes of every piece of a model, in one array."""

    def __init__(self, model: bytes):
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [bytes([int(library.id_to_piece(i)[3:5], 16)]) if library.is_byte(i)
                  else b"" if library.is_control(i) else library.id_to_piece(i).replace("▁", " ").encode()
                  for i in range(library.get_piece_size())]
        self.letters = np.frombuffer(b"".join(pieces), np.uint8)
        self.sizes = np.array([len(p) for p in pieces], np.int32)
        self.begins = np.cumsum(self.sizes, dtype=np.int32) - self.sizes

    def spelled(self, ids: np.ndarray) -> bytes:
        """What a run of ids spells."""
        size = self.sizes[ids]
        ends = np.cumsum(size, dtype=np.int32)
        place = np.arange(size.sum(), dtype=np.int32) + np.repeat(self.begins[ids] - ends + size, size)
        return self.letters[place].tobytes()

    def texts(self, ids: pa.ListArray) -> list[bytes]:
        """The UTF-8 text of each list of ids; NULL reads as an empty list."""
        flat = ids.flatten().to_numpy(zero_copy_only=False)
        counts = np.nan_to_num(np.array(ids.value_lengths().to_pylist(), float)).astype(int)
        data = b"".join(self.spelled(flat[a:a + CHUNK]) for a in range(0, len(flat), CHUNK))
        edges = np.append(0, np.cumsum(self.sizes[flat], dtype=np.int64))[np.append(0, np.cumsum(counts))]
        # The first blank of a text is the one the encoder put there.
        return [data[x + (data[x:x + 1] == b" " and y > x):y] for x, y in zip(edges, edges[1:])]


def combined(first: set[tuple[State, State]], second: set[tuple[State, State]]) -> set[tuple[State, State]]:
    """The matrix of two neighbouring stretches taken as one; the grouping of stretches makes no difference."""
    onward: dict[State, list[State]] = {}
    for b, c in second:
        onward.setdefault(b, []).append(c)
    return {(a, c) for a, b in first for c in onward.get(b, ())}


def path_states(matrices: list[set[tuple[State, State]]], enter: State = (0, 0), leave: State = (0, 0)) -> list[State]:
    """The states before, between and after stretches of a text, given the first and the last."""
    reach = [{enter}]
    for m in matrices:
        reach.append({b for a, b in m if a in reach[-1]})
    states = [leave]
    for m, before in zip(reversed(matrices), reversed(reach[:-1])):
        states.append(min(a for a, b in m if b == states[-1] and a in before))
    return states[::-1]


def _id_lists(found: list[array]) -> pa.Array:
    ends = np.cumsum([0, *map(len, found)])
    flat = np.concatenate([np.frombuffer(x, np.int32) for x in found if len(x)] or [np.empty(0, np.int32)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def _place(columns: list[str], name: str) -> int:
    """The position of a column, whose name is matched as Spark does: without regard to case."""
    return [c.lower() for c in columns].index(name.lower())


def _slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The batches in slices of so few rows that their Python objects stay small."""
    for batch in batches:
        for a in range(0, batch.num_rows, rows):
            yield batch.slice(a, rows)


def _encode_small(model: bytes, place: int):
    """Add the ids of the text at ``place`` of each row, and whether they decode to it again.

    Both are done in one pass, so a task needs one Python process and each text travels once.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = Encoder(model), Decoder(model)
        for batch in _slices(batches, 64):
            rows = batch.column("row")
            texts = [t or "" for t in rows.field(place).to_pylist()]
            ids = _id_lists(encoder.words([prepared(t) for t in texts]))
            same = [t.encode() == back for t, back in zip(texts, decoder.texts(ids))]
            yield pa.RecordBatch.from_arrays([rows, ids, pa.array(same, pa.bool_())], ["row", "token_ids", "same"])
    return run


def _cut(longest: int):
    """Chunks of giant texts, each with the characters around it that its border pieces may reach."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digest, text in zip(batch.column("digest").to_pylist(), batch.column("text")):
                text = prepared(text.as_py())
                for no, start in enumerate(range(0, len(text), CHUNK)):
                    low, end = max(0, start - longest), min(len(text), start + CHUNK)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([x], t) for x, t in (
                            (digest, pa.string()), (no, pa.int32()), (text[low:end + longest], pa.string()),
                            (start - low, pa.int32()), (end - low, pa.int32()))],
                        ["digest", "no", "text", "start", "end"])
    return run


def _transfers(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model)
        for batch in _slices(batches, 16):
            rows = batch.to_pylist()
            moves = [[[*a, *b] for a, b in encoder.transfer(r["text"], r["start"], r["end"])] for r in rows]
            yield pa.RecordBatch.from_arrays([batch.column("digest"), batch.column("no"),
                                              pa.array(moves, pa.list_(pa.list_(pa.int32())))],
                                             ["digest", "no", "moves"])
    return run


def _matrices(chunks: list[dict]) -> list[set[tuple[State, State]]]:
    return [{((m[0], m[1]), (m[2], m[3])) for m in c["moves"]} for c in chunks]


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The matrix of each row's chunks taken as one."""
    for batch in batches:
        moves = [[[*a, *b] for a, b in reduce(combined, _matrices(row["chunks"]))] for row in batch.select(["chunks"]).to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(moves, pa.list_(pa.list_(pa.int32())))], [*batch.schema.names, "moves"])


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The states on either side of each of a row's chunks, which lie between the row's own ``states``."""
    for batch in batches:
        for row in batch.to_pylist():
            states = path_states(_matrices(row["chunks"]), tuple(row["states"][:2]), tuple(row["states"][2:]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["digest"]] * len(row["chunks"])), pa.array([c["no"] for c in row["chunks"]], pa.int32()),
                 pa.array([[*a, *b] for a, b in zip(states, states[1:])], pa.list_(pa.int32()))],
                ["digest", "no", "states"])


def _all_states(moves: DataFrame) -> DataFrame:
    """(digest, no, states): the states around every chunk, from the matrices of all chunks.

    Neighbouring chunks are combined in groups, in parallel. A text's states at the borders of its groups follow
    from the groups' matrices alone, and the states within each group from those at its borders.
    """
    def gathered(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("no", "moves"))).alias("chunks"))

    kind, states = "array<struct<no:int,moves:array<array<int>>>>", "digest string, no int, states array<int>"
    groups = stored(gathered(moves.withColumn("part", F.expr(f"no div {GROUP}").cast("int")), "digest", "part")
                    .mapInArrow(_products, f"digest string, part int, chunks {kind}, moves array<array<int>>"), "chunk-groups")
    ends = F.array(*[F.lit(0)] * 4)
    borders = gathered(groups.select("digest", F.col("part").alias("no"), "moves"), "digest").withColumn("states", ends).mapInArrow(_paths, states)
    return (groups.select("digest", "part", "chunks").join(borders.withColumnRenamed("no", "part"), ["digest", "part"])
            .select("digest", "chunks", "states").mapInArrow(_paths, states))


def _encode_chunks(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model)
        for batch in _slices(batches, 16):
            found = [encoder.between(r["text"], r["start"], r["end"], tuple(r["states"][:2]), tuple(r["states"][2:]))
                     for r in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("digest"), batch.column("no"), _id_lists(found)],
                                             ["digest", "no", "ids"])
    return run


def encode_texts(docs: DataFrame, model: bytes, text_column: str = "text", ids_column: str = "token_ids",
                 check_column: str = "round_trip") -> DataFrame:
    """``docs`` with the ids of each text's pieces; NULL and empty texts have an empty list.

    ``check_column`` says whether the ids decode to the same text, NULL counting as the empty one. Giant
    texts are encoded once per distinct text, so repeated rows and ids do not matter. Existing columns named
    ``ids_column`` or ``check_column`` are replaced.
    """
    docs = docs.drop(ids_column, check_column)
    text = F.coalesce(F.col("row")[text_column], F.lit(""))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")).withColumn("text", text)
    row_type = rows.schema["row"].dataType.simpleString()
    small = rows.filter(F.char_length("text") < CHUNK).select("row").mapInArrow(
        _encode_small(model, _place(docs.columns, text_column)), f"row {row_type}, token_ids array<int>, same boolean")

    giant = rows.filter(F.char_length("text") >= CHUNK).withColumn("digest", F.sha2("text", 256))
    longest = Encoder(model).longest
    chunks = stored(giant.groupBy("digest").agg(F.first("text").alias("text")).mapInArrow(
        _cut(longest), "digest string, no int, text string, start int, end int").repartition("digest", "no"), "chunks")
    moves = chunks.mapInArrow(_transfers(model), "digest string, no int, moves array<array<int>>")
    encoded = (chunks.join(_all_states(moves), ["digest", "no"])
               .mapInArrow(_encode_chunks(model), "digest string, no int, ids array<int>")
               .groupBy("digest").agg(F.sort_array(F.collect_list(F.struct("no", "ids"))).alias("parts"))
               .select("digest", F.flatten("parts.ids").alias("token_ids")))
    decoded = decode_ids(encoded, model)
    both = small.unionByName(giant.join(decoded, "digest").select("row", "token_ids", (F.col("decoded") == F.col("text")).alias("same")))
    return both.select("row.*", F.col("token_ids").alias(ids_column), F.col("same").alias(check_column))


def _decode(model: bytes, place: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(model)
        for batch in _slices(batches, 16):
            rows = batch.column("row")
            yield pa.RecordBatch.from_arrays([rows, pa.array(decoder.texts(rows.field(place)), pa.binary())], ["row", "decoded"])
    return run


def decode_ids(docs: DataFrame, model: bytes, ids_column: str = "token_ids", text_column: str = "decoded") -> DataFrame:
    """``docs`` with the text that each row's ids stand for; NULL and empty lists give the empty text.

    Encoding and decoding return every text unchanged, except that U+2581 comes back as a blank.
    """
    docs = docs.drop(text_column)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    row_type = rows.schema["row"].dataType.simpleString()
    return (rows.mapInArrow(_decode(model, _place(docs.columns, ids_column)), f"row {row_type}, decoded binary")
            .select("row.*", F.col("decoded").cast("string").alias(text_column)))
