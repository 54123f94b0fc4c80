"""Lexicon and regex labelling functions (voters), each giving a noisy vote on whether a text is toxic."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickyard.llm.words import Words, distinct

# Common abusive words, by category and language.
SEED_LEXICONS = {
    "insults": "cretin dumbass fool idiot idiots imbecile jerk loser losers moron morons scum scumbag",
    "contempt": "brainless disgusting dumb hideous pathetic repulsive stupid useless vile worthless",
    "profanity": "asshole bastard bitch bullshit crap fuck fucked fucking shit",
    "german": "abschaum arschloch depp dummkopf scheiße trottel vollidiot",
    "french": "abruti connard connasse crétin imbécile merde ordure salaud",
    "spanish": "cabrón estúpido gilipollas idiota imbécil mierda pendejo",
}
# RE2 patterns that detect an abusive tone.
PATTERNS = {
    "personal_attack": r"(?i)\byou(?:'re| are)? (?:such an? |an? |so )?(?:idiot|moron|loser|stupid|pathetic|joke)\b",
    "threat": r"(?i)\b(?:kill yourself|go die|(?:i'll|i will|gonna) (?:kill|hurt|destroy) you)\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|nobody likes you)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]+c?k|sh[*#@!1]t|b[*#@!1]tch|a\$\$)",
    "shouting": r"(?:[A-Z]{3,}!* ){3}[A-Z]{3,}!",
}
# Prefix lengths in bytes, where 0 means the whole word. Prefixes match the inflected forms of a stem.
TERM_SIZES = (0, 4, 5, 6, 7)
# Cap on term frequency per text; further occurrences add no signal.
SATURATION = 4
_KIND_BITS = np.uint64(7)


class Terms:
    """Term hashes for every word in a batch of texts, with one array per entry in TERM_SIZES."""

    def __init__(self, texts: pa.Array):
        words = Words.folded(texts)
        self.texts = texts
        self.owners = words.owners()
        self._spans = list(words.spans())
        hashes = np.stack(
            [words.stems(size) if size else words.hashes() for size in TERM_SIZES]
        )
        self.hashes = (
            hashes & ~_KIND_BITS | np.arange(len(TERM_SIZES), dtype=np.uint64)[:, None]
        )

    def per_text(self) -> list[np.ndarray]:
        """Return the terms of each text, keeping at most SATURATION occurrences of each."""
        return [
            distinct(self.hashes[:, span].ravel(), SATURATION) for span in self._spans
        ]


def get_term_kinds(terms: np.ndarray) -> np.ndarray:
    """Return each term's index into TERM_SIZES."""
    return terms & _KIND_BITS


def hash_whole_words(words: str) -> np.ndarray:
    """Return the distinct whole-word term hashes of a space-separated word list."""
    return distinct(Terms(pa.array([words])).hashes[0])


class TermIndex:
    """A sorted set of term hashes, where a term's position is its id."""

    def __init__(self, terms: np.ndarray):
        self.terms = distinct(terms)
        self._may_hold = np.zeros(1 << 18, bool)
        self._may_hold[self._cells(self.terms)] = True

    def found_in(self, texts: Terms) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and term id of each match, with each pair repeated at most SATURATION times."""
        hashes = texts.hashes.ravel()
        candidates = np.flatnonzero(self._may_hold[self._cells(hashes)])
        term_ids = np.minimum(
            np.searchsorted(self.terms, hashes[candidates]), len(self.terms) - 1
        )
        is_match = self.terms[term_ids] == hashes[candidates]
        text_idx = texts.owners.take(candidates[is_match], mode="wrap")
        return np.divmod(
            distinct(text_idx * len(self.terms) + term_ids[is_match], SATURATION),
            len(self.terms),
        )

    @staticmethod
    def _cells(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(46)).view(np.int64)


@dataclass(frozen=True)
class Lexicon:
    """A set of terms and the minimum number of hits required for a positive vote."""

    terms: np.ndarray
    least_hits: int = 1


class Voters:
    """Labelling functions: lexicons, which vote 1 given enough hits, followed by patterns, which vote 1 on a match."""

    def __init__(self, lexicons: Mapping[str, Lexicon], patterns: Mapping[str, str]):
        self.names = [*lexicons, *patterns]
        self.lexicons = dict(lexicons)
        self.patterns = dict(patterns)
        self.index = TermIndex(
            np.concatenate([lexicon.terms for lexicon in lexicons.values()])
        )
        self._listed = np.stack(
            [np.isin(self.index.terms, lexicon.terms) for lexicon in lexicons.values()],
            axis=1,
        )

    def votes(self, terms: Terms) -> np.ndarray:
        """Return a binary matrix with one row per text and one column per voter."""
        texts, (text_idx, term_ids) = terms.texts, self.index.found_in(terms)
        hits = np.zeros((len(texts), len(self.lexicons)), np.int64)
        np.add.at(hits, text_idx, self._listed[term_ids])
        by_lexicon = hits >= [lexicon.least_hits for lexicon in self.lexicons.values()]
        by_pattern = (
            pc.match_substring_regex(texts, pattern).to_numpy(False)
            for pattern in self.patterns.values()
        )
        return np.column_stack([by_lexicon, *by_pattern]).astype(np.int64)


@dataclass(frozen=True)
class Features:
    """The classifier's feature space: vocabulary terms, followed by one feature per voter."""

    vocabulary: TermIndex
    voters: Voters

    def __len__(self) -> int:
        return len(self.vocabulary.terms) + len(self.voters.names)

    def found_in(self, terms: Terms) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and feature id of each feature occurrence."""
        (term_rows, term_ids), (vote_rows, voter_idx) = (
            self.vocabulary.found_in(terms),
            self.voters.votes(terms).nonzero(),
        )
        return np.concatenate([term_rows, vote_rows]), np.concatenate(
            [term_ids, len(self.vocabulary.terms) + voter_idx]
        )
