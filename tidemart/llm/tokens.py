"""Encoding whole texts with a ``tokenizers`` vocabulary inside Spark tasks.

White space never ends up inside a token of the word vocabularies used here, so a text's ids
are the ids of its space-separated chunks put together. ``Encoder`` keeps the ids of chunks
it has met; words repeat so often that most of a text is then looked up, not encoded. The
result is the same as encoding the whole text at once.
"""

from __future__ import annotations

import json
import os
import threading
import time

import numpy as np
from pyspark.sql import SparkSession

#: File name of the lower-casing word vocabulary inside the tokenizer folder.
WORD_VOCABULARY = "word_bpe_49k.json"
#: Chunks an encoder remembers before it starts afresh (some 200 MB).
REMEMBERED = 800_000
#: Seconds without a text after which a worker gives up its encoder.
IDLE_SECONDS = 3
#: Marks that may follow a plain word; the vocabulary always splits them from it.
MARKS = ".,;:!?"


def vocabulary(path: str | None = None) -> str:
    """The vocabulary file's JSON text, read on the driver and sent to tasks with the code.

    ``path`` is a file or a folder holding ``WORD_VOCABULARY``; the folder named by
    TOKENIZER_DIR is the default. A vocabulary is a few MB whatever the corpus.
    """
    path = path or os.environ["TOKENIZER_DIR"]
    if os.path.isdir(path):
        path = os.path.join(path, WORD_VOCABULARY)
    with open(path, encoding="utf-8") as file:
        return file.read()


def share_vocabulary(spark: SparkSession, path: str | None = None):
    """The vocabulary as a broadcast value for ``encoder``."""
    return spark.sparkContext.broadcast(vocabulary(path))


class Encoder:
    """Encodes texts to little-endian unsigned ids of ``width`` bytes (2 or 4).

    With ``plain_specials`` a special token's name in a text is ordinary text, so that its id
    can serve as a separator between documents.
    """

    def __init__(self, spec: str, width: int = 4, plain_specials: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.full = Tokenizer.from_str(spec)
        # Lower-case Latin words need neither normalising nor patterns, which take most of the time.
        split = [{"type": "WhitespaceSplit"}, {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]
        light = json.loads(spec) | {"normalizer": None, "pre_tokenizer": {"type": "Sequence", "pretokenizers": split}}
        self.light = Tokenizer.from_str(json.dumps(light))
        self.full.encode_special_tokens = self.light.encode_special_tokens = plain_specials
        self.dtype = np.dtype(f"<u{width}")
        if width == 2 and self.full.get_vocab_size() > 1 << 16:
            raise ValueError("the vocabulary has ids beyond two bytes")
        # Special tokens are looked for before the text is put in lower case, so texts that may hold one keep theirs.
        self.openings = {token["content"][:2] for token in json.loads(spec).get("added_tokens", [])}
        self.known: dict[str, bytes] = {}
        self.texts = 0

    def encode(self, text: str | None) -> bytes:
        """All ids of ``text``, without special tokens; null is taken as empty."""
        self.texts += 1
        text = text or ""
        try:
            text.encode("latin-1")
            latin = not any(opening in text for opening in self.openings)
        except UnicodeEncodeError:
            latin = False
        if latin:
            text = text.lower()
        chunks = text.replace("\n", " ").split(" ")
        parts = list(map(self.known.get, chunks))
        missing, at = [], -1
        for _ in range(parts.count(None)):
            at = parts.index(None, at + 1)
            missing.append(at)
        if missing:
            self._learn({chunks[i] for i in missing}, latin)
            for i in missing:
                parts[i] = self.known[chunks[i]]
            if len(self.known) > REMEMBERED:
                self.known = {}
        return b"".join(parts)

    def _learn(self, chunks: set[str], latin: bool) -> None:
        known = self.known
        cores = {c: core for c in chunks if (core := c.rstrip(MARKS)).isalpha()} if latin else {}
        other = [c for c in chunks if c not in cores]
        other += {c[len(core):] for c, core in cores.items()}
        for chunk, encoding in zip(other, self.full.encode_batch(other, add_special_tokens=False)):
            known[chunk] = np.array(encoding.ids, self.dtype).tobytes()
        if fresh := list({core for core in cores.values() if core not in known}):
            encoding = self.light.encode(" ".join(fresh), add_special_tokens=False)
            data, start = np.array(encoding.ids, self.dtype).tobytes(), 0
            ends = np.cumsum(np.bincount(encoding.word_ids)) * self.dtype.itemsize
            for word, end in zip(fresh, ends.tolist()):
                known[word] = data[start:end]
                start = end
        for chunk, core in cores.items():
            known[chunk] = known[core] + known[chunk[len(core):]]


def small_batches(batches, rows: int = 1000):
    """Arrow batches of at most ``rows`` rows, so that few texts at a time become Python objects."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


_encoders: dict[int, Encoder] = {}


def encoder(shared, width: int = 4, plain_specials: bool = False) -> Encoder:
    """This Python worker's encoder for a shared vocabulary.

    It outlives single tasks, as the next one needs the same chunks. Workers live on when other
    work follows, so an encoder that is idle for some seconds is given up.
    """
    key = hash((shared.value, width, plain_specials))
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(shared.value, width, plain_specials)
        threading.Thread(target=_give_up_when_idle, args=(key, _encoders[key]), daemon=True).start()
    return _encoders[key]


def _give_up_when_idle(key: int, watched: Encoder) -> None:
    texts = -1
    while _encoders.get(key) is watched and texts != watched.texts:
        texts = watched.texts
        time.sleep(IDLE_SECONDS)
    if _encoders.get(key) is watched:
        del _encoders[key]
