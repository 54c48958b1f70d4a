"""Cheap, noisy labelling functions for toxicity: lexicons, regexes, and lexicons mined from a few labelled texts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tailfin.llm.terms import STEM_LENGTHS, TermIncidence, find_terms, stem_length

# Common abusive words by category, in English and a few other languages. A trailing asterisk marks a stem.
LEXICONS = {
    "insults": "idiot* moron* imbecil* cretin* loser losers clown clowns jerk dimwit halfwit dumbass".split(),
    "belittling": "stupid dumb pathetic worthless useless brainless ignorant incompetent ugly".split(),
    "contempt": "scum scumbag trash garbage filth vermin parasite disgusting repulsive vile".split(),
    "profanity": "fuck* shit shitty bullshit bitch* asshole* bastard* crap".split(),
    "foreign": "connard* salope abruti* merde arschloch scheiße trottel dummkopf gilipollas cabrón mierda".split(),
}

# Phrase-level regexes, in RE2 syntax.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such |so |just |nothing but )(?:an? )?\w+",
    "dismissal": r"(?i)\b(?:shut up|go to hell|get lost|screw you|nobody (?:likes|wants) you)\b",
    "threat": r"(?i)\b(?:i(?:'ll| will) (?:kill|hurt|destroy) you|kill yourself|hope you die|drop dead)\b",
    "masked_curse": r"\b[a-z]{1,2}[*@#$!]{1,3}[a-z]{1,3}\b",
    "shouting": r"\b[A-Z]{3,} [A-Z]{3,}!{2,}",
}

# The label model counts documents per vote combination, and there can be up to 2 ** MAX_VOTERS combinations.
MAX_VOTERS = 20


@dataclass(frozen=True)
class Voters:
    """Labelling functions that vote "toxic" when a text contains a lexicon term or matches a pattern."""

    lexicons: Mapping[str, Sequence[str]]
    patterns: Mapping[str, str]

    def __post_init__(self):
        if not 0 < len(self.names) <= MAX_VOTERS:
            raise ValueError(
                f"There must be 1 to {MAX_VOTERS} voters, not {len(self.names)}"
            )

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns]

    def ballots(self, texts: pa.Array) -> np.ndarray:
        """Return each text's votes as a bitmask, with the first voter in the least significant bit."""
        term_masks = {}
        for voter_index, terms in enumerate(self.lexicons.values()):
            term_masks |= {
                term: term_masks.get(term, 0) | 1 << voter_index for term in terms
            }
        rows, term_ids = find_terms(texts, list(term_masks))
        vote_masks = np.zeros(len(texts), np.int64)
        np.bitwise_or.at(
            vote_masks, rows, np.fromiter(term_masks.values(), np.int64)[term_ids]
        )
        for voter_index, pattern in enumerate(
            self.patterns.values(), start=len(self.lexicons)
        ):
            vote_masks |= (
                pc.match_substring_regex(texts, pattern).cast(pa.int64()).to_numpy()
                << voter_index
            )
        return vote_masks

    def votes(self, vote_masks: np.ndarray) -> np.ndarray:
        """Unpack vote bitmasks into a 0/1 matrix with one row per mask and one column per voter."""
        return (vote_masks[:, None] >> np.arange(len(self.names)) & 1).astype(np.int8)


def mine_lexicons(examples: TermIncidence, min_gain: float) -> dict[str, list[str]]:
    """Build one lexicon of whole words and one per stem length, each by greedy set cover of the toxic examples.

    An example's weight is divided by four each time it is covered, and a term's marginal gain must be at least
    ``min_gain``. This excludes the many benign words that happen to occur in one toxic text and its duplicates.
    """
    lexicons = {}
    for length in (None, *STEM_LENGTHS):
        weights = examples.labels.copy()
        selected_terms = []
        for term, rows in examples.rows_with.items():
            if stem_length(term) == length and weights[rows].sum() >= min_gain:
                weights[rows] /= 4
                selected_terms.append(term)
        if selected_terms:
            lexicons[f"mined_stems_{length}" if length else "mined_words"] = (
                selected_terms
            )
    return lexicons
