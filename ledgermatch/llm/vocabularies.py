"""Tokenization with public subword vocabularies, encoding each distinct word only once."""

import base64
import os
import re
from collections.abc import Callable, Sequence
from functools import cache, partial
from itertools import batched, chain
from pathlib import Path
from typing import ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from ledgermatch.llm.words import Ragged, Words

WORD_BPE = "word_bpe_49k.json"
PIECE_BPE = "piece_bpe_32k.model"
BYTE_BPE = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern for the byte-level BPE vocabularies in rank files. The lookahead is
# bounded because a million consecutive spaces would overflow the regex engine's stack.
RANK_FILE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,4096}(?!\S)|\s+"""

MEMO_BYTES = 64 << 20
WORDS_PER_CALL = 512

# A plain word consists of Latin letters with optional trailing punctuation.
_LETTERS, _PUNCTUATION = "[A-Za-zÀ-ÖØ-öø-ÿ]+", ".,;:!?#$%&*)"

Encoder = Callable[[pa.StringArray], pa.ListArray]


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return a vocabulary's path in `folder` or TOKENIZER_DIR. It must exist on every executor."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordMemo:
    """A per-worker cache of token ids by word, stored in flat arrays.

    When the total size of a process's caches exceeds `MEMO_BYTES`, the least recently used cache is
    cleared. Caching is only an optimisation: results never depend on the cache contents.
    """

    _by_last_use: ClassVar[dict["WordMemo", None]] = {}

    def __init__(self, encode: Encoder) -> None:
        self._encode = encode
        self._forget()

    def _bytes(self) -> int:
        return self._words.nbytes + self._ids.nbytes

    def _forget(self) -> None:
        self._by_last_use.pop(self, None)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, words: Words) -> Ragged:
        """Encode each text by concatenating the token ids of its words."""
        while sum(map(WordMemo._bytes, self._by_last_use)) > MEMO_BYTES:
            next(iter(self._by_last_use))._forget()
        self._by_last_use[self] = self._by_last_use.pop(self, None)
        cache_indices = words.find_in(self._words)
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))

        new_words = words.distinct.take(cache_misses)
        self._ids = pa.concat_arrays([self._ids, self._encode(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        return words.codes.expand(Ragged.of_lists(self._ids.take(cache_indices)))


class TokenizerVocabulary:
    """A vocabulary from a `tokenizers` (.json), `sentencepiece` (.model) or rank (.tiktoken) file.

    `is_fallback` marks the ids that represent raw bytes instead of whole characters. `is_wordwise`
    is true if the vocabulary drops whitespace, so that a text's ids are exactly those of its words.
    """

    def __init__(self, path: str) -> None:
        self.is_wordwise = False
        loaders = {
            ".json": self._tokenizer,
            ".model": self._pieces,
            ".tiktoken": self._ranks,
        }
        encode_words, self.is_fallback = loaders[Path(path).suffix](path)
        self.size = len(self.is_fallback)
        self.encode = WordMemo(encode_words).encode

    def _tokenizer(self, path: str):
        tokenizer = Tokenizer.from_file(path)

        def encode(words: list[str]) -> list[list[int]]:
            return [
                x.ids
                for x in tokenizer.encode_batch_fast(words, add_special_tokens=False)
            ]

        text_ids, *word_ids = encode([" One\ttwo,\n\n3 ", "One", "two,", "3"])
        self.is_wordwise = text_ids == list(chain(*word_ids))
        return _with_plain_word_fast_path(tokenizer, encode), np.zeros(
            tokenizer.get_vocab_size(), bool
        )

    def _pieces(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = list(range(len(model)))
        is_fallback = np.array(model.is_byte(ids)) | np.array(model.is_unknown(ids))
        return make_batched_encoder(partial(model.encode, num_threads=1)), is_fallback

    def _ranks(self, path: str):
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        model = tiktoken.Encoding(
            Path(path).stem,
            pat_str=RANK_FILE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        is_fallback = np.zeros(model.n_vocab, bool)
        for token, rank in ranks.items():
            is_fallback[rank] = token.decode(errors="ignore").encode() != token
        return (
            make_batched_encoder(
                lambda words: [model.encode_ordinary(" " + w) for w in words]
            ),
            is_fallback,
        )


@cache
def load_vocabulary(path: str) -> TokenizerVocabulary:
    """Load a vocabulary file, cached per process."""
    return TokenizerVocabulary(path)


def load_wordwise_vocabulary(path: str) -> TokenizerVocabulary:
    """Load a vocabulary that must drop whitespace, for callers that need a text's exact ids."""
    if not (vocabulary := load_vocabulary(path)).is_wordwise:
        raise ValueError(
            f"{path} encodes white space; this needs a vocabulary that drops it"
        )
    return vocabulary


def make_batched_encoder(
    encode: Callable[[list[str]], Sequence[Sequence[int]]],
) -> Encoder:
    """Wrap `encode` as an Arrow encoder that processes words in batches of `WORDS_PER_CALL`."""

    def encode_all(words: pa.StringArray) -> pa.ListArray:
        batches = map(
            list, batched(words.to_numpy(zero_copy_only=False), WORDS_PER_CALL)
        )
        return pa.chunked_array(
            map(encode, batches), pa.list_(pa.int32())
        ).combine_chunks()

    return encode_all


def _with_plain_word_fast_path(tokenizer: Tokenizer, encode: Callable) -> Encoder:
    """Wrap `encode` with a fast path for plain words, if it gives the same ids on probe inputs.

    Normalisation and pre-tokenization cost several times as much as the BPE merges, yet for a plain
    word they only remap its letters and split off its punctuation. The fast path passes these parts
    directly to the tokenizer's model, once each, regardless of case and attached punctuation.
    """
    if not (tokenizer.normalizer and tokenizer.pre_tokenizer):
        return make_batched_encoder(encode)
    is_letters = re.compile(_LETTERS).fullmatch
    tokenize = tokenizer.model.tokenize
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    normalize = tokenizer.normalizer.normalize_str
    letters = list(filter(is_letters, map(chr, range(256))))
    char_map = {
        ord(c): "".join(part for part, _ in split(normalize(c))) for c in letters
    }

    def encode_part(part: str) -> list[int]:
        if is_letters(part):
            return [token.id for token in tokenize(part.translate(char_map))]
        return encode([part])[0]

    part_cache = WordMemo(
        make_batched_encoder(lambda strings: list(map(encode_part, strings)))
    )

    def encode_words(words: pa.StringArray) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, f"^{_LETTERS}[{_PUNCTUATION}]*$")
        separated = pc.replace_substring_regex(
            pc.utf8_lower(words), f"[{_PUNCTUATION}]+", r" \0"
        )
        return part_cache.encode(
            Words.of_texts(pc.if_else(is_plain, separated, words))
        ).to_lists()

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    infixes = [*letters, *_PUNCTUATION, *added_tokens]
    probes = [
        f"Over{infix}{suffix}" for infix in infixes for suffix in ("", "ing", "?!")
    ]
    ids_match = encode_words(pa.array(probes)).to_pylist() == encode(probes)
    return encode_words if ids_match else make_batched_encoder(encode)
