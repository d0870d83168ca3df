"""SentencePiece encoding and decoding by a streaming Viterbi search."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece as spm
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Taken off the lowest score for a character that no piece covers.
UNKNOWN_PENALTY = 10.0


class PieceModel:
    """A SentencePiece vocabulary whose best-scoring segmentation is found in one pass over the text.

    A text is written with a leading space and its spaces as ``▁``.  Of all ways
    to cut it into pieces, the one with the highest sum of scores is taken;
    characters without a piece become byte pieces.  Between equals, the longer
    last piece wins.
    """

    def __init__(self, model_file: str, most_words: int = 300_000):
        model = spm.SentencePieceProcessor(model_file=model_file)
        names = [model.id_to_piece(i) for i in range(model.vocab_size())]
        self.texts = {i: p for i, p in enumerate(names) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
        scores = {p: model.get_score(i) for i, p in self.texts.items()}
        self.ids = {p: i for i, p in self.texts.items()}
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(names) if model.is_byte(i)}
        #: What each id stands for, in UTF-8.
        self.spelled = [self.texts[i].encode() if i in self.texts else b"" for i in range(len(names))]
        for byte, i in self.bytes.items():
            self.spelled[i] = bytes([byte])
        if len(self.bytes) < 256:
            raise ValueError("the model has no byte pieces, so some texts would not survive decoding")
        self.longest = max(map(len, scores))
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY
        #: The score of every piece; what only begins pieces cannot be taken.  Single characters without a piece join as they are met.
        self.steps = {p[:k]: -np.inf for p in scores for k in range(2, len(p))} | {p[0]: self.unknown for p in scores} | scores
        #: Characters that stand side by side in a piece; between any others lies a boundary.
        self.joined = {a + b for p in scores for a, b in zip(p, p[1:])}
        self.spaces_lead = not any(a != SPACE == b for a, b in self.joined)
        self.breaks_alone = not any("\n" in pair for pair in self.joined)
        #: Ids of words met lately and before; words that keep coming back stay.
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.most_words = most_words

    def stream(self, text: str) -> Iterator[int]:
        """The ids of a text already written with ``▁``, yielded as soon as they are certain.

        The window holds the best path to every position still in use.  After
        each few pieces' lengths, the boundary through which all these paths
        lead is looked up; the ids before it can no longer change, so they are
        handed out and leave the window.
        """
        longest, stride, start, done = self.longest, 4 * self.longest, 0, 0
        score, came = [0.0], [0]
        while True:
            window = text[start : start + done + stride + longest]
            until = min(done + stride, len(window))
            score += [-np.inf] * (len(window) + 1 - len(score))
            came += [0] * (len(window) + 1 - len(came))
            self._advance(window, done, until, score, came)
            if start + until == len(text):
                yield from self._path(window, until, came)
                return
            fixed = self._meeting(until, score, came)
            yield from self._path(window, fixed, came)
            score, came = score[fixed:], [max(c - fixed, 0) for c in came[fixed:]]
            start, done = start + fixed, until - fixed

    def _advance(self, text: str, at: int, until: int, score: list[float], came: list[int]) -> None:
        """Continue the best paths to the positions from ``at`` up to ``until`` by one piece each."""
        get, ends = self.steps.get, len(text) + 1
        for at in range(at, until):
            base = score[at]
            for end in range(at + 1, ends):
                step = get(text[at:end])
                if step is None:
                    if end > at + 1:
                        break
                    step = self.steps[text[at]] = self.unknown
                if base + step > score[end]:
                    score[end], came[end] = base + step, at

    @staticmethod
    def _meeting(until: int, score: list[float], came: list[int]) -> int:
        """The last boundary through which the best paths to all positions in use lead."""
        live = {p for p in range(until, len(score)) if score[p] > -np.inf}
        while len(live) > 1:
            last = max(live)
            live.remove(last)
            live.add(came[last])
        return min(live.pop(), until)

    def _path(self, text: str, end: int, came: list[int]) -> list[int]:
        out: list[int] = []
        while end:
            begin = came[end]
            found = self.ids.get(text[begin:end])
            if found is None:
                out += [self.bytes[b] for b in reversed(text[begin:end].encode("utf-8", "replace"))]
            else:
                out.append(found)
            end = begin
        out.reverse()
        return out

    def _word(self, word: str) -> bytes:
        if found := self.words.get(word):
            return found
        found = self.older.get(word)
        if found is None:
            cuts = [] if word[1:].isalpha() else [k for k in range(1, len(word)) if word[k - 1 : k + 1] not in self.joined]
            if cuts:
                found = b"".join([self._word(word[a:b]) for a, b in zip([0, *cuts], [*cuts, len(word)])])
            else:
                found = np.array([*self.stream(word)], np.int32).tobytes()
        self.words[word] = found
        return found

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text; an empty or null text has none.

        Where two characters stand side by side in no piece, all paths meet.  So
        if no piece holds a space after another character, what lies between
        spaces is searched once and kept for when it comes again.
        """
        if not text:
            return np.empty(0, np.int32)
        marked = SPACE + text.replace(" ", SPACE)
        if not self.spaces_lead:
            return np.array([*self.stream(marked)], np.int32)
        if len(self.words) > self.most_words:
            self.words, self.older = {}, self.words
        known, learn = self.words.get, self._word
        # A blank goes before each run of spaces and around line breaks, then the text is split there.
        parted = marked.replace(SPACE, " " + SPACE).replace(SPACE + " ", SPACE)
        if not any("\n" in pair for pair in self.joined):
            parted = parted.replace("\n", " \n ")
        return np.frombuffer(b"".join([known(w) or learn(w) for w in parted.split(" ") if w]), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids."""
        return b"".join(map(self.spelled.__getitem__, ids.tolist())).decode("utf-8", "replace").replace(SPACE, " ")[1:]


@cache
def piece_model(model_file: str) -> PieceModel:
    """The model that all tasks of a worker process share, with the words it has met."""
    return PieceModel(model_file)


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text: (id, n_ids, ids, decoded_equal).

    ``decoded_equal`` tells whether decoding the ids gives the text back, which
    fails only for texts that hold the character ``▁`` itself.  Null and
    empty texts have no ids.  Other columns are ignored, whatever their names.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_file)
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                texts = part.column("text").to_pylist()
                ids = [model.encode(t) for t in texts]
                lengths = np.array([len(i) for i in ids], np.int64)
                listed = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(np.concatenate(ids)))
                equal = pa.array([model.decode(i) == (t or "") for i, t in zip(ids, texts)])
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(lengths), listed, equal], ["id", "n_ids", "ids", "decoded_equal"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {id_type}, n_ids long, ids array<int>, decoded_equal boolean")
