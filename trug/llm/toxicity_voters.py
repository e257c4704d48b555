"""Cheap, noisy labelling functions (voters) for toxicity. Each either flags a text or abstains."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trug.llm.lexicons import hit_weights, term_positions
from trug.llm.words import TokenizedTexts

# Abusive English terms, by category.
_WORDS = {
    "insults": "clown creep dumb fool idiot idiots imbecile jerk loser moron morons stupid",
    "contempt": "disgusting filth garbage pathetic scum subhuman trash vermin vile worthless",
    "profanity": "asshole bastard bitch bullshit crap damn fuck* piss shit shitty",
    "violence": "behead exterminate kill lynch murder slaughter stab strangle",
}
LEXICONS = {category: words.split() for category, words in _WORDS.items()}

# RE2 patterns for abusive phrasing.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such an?|nothing but|an? (?:total|complete))\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|get lost|drop dead|nobody likes you)\b",
    "threat": r"(?i)\b(?:kill|hurt|destroy|beat) (?:you|yourself)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2})",
    "shouting": r"[A-Z]{4,} [A-Z]{2,}!{2,}",
}

# Weighted hit count thresholds for a single lexicon, and for sustained abuse across all lexicons.
VOTE_THRESHOLD = 0.5
SUSTAINED_ABUSE_THRESHOLD = 1.25

# Vote combinations are counted in a single process, and n voters can produce 2**n of them.
MAX_VOTERS = 20


@dataclass(frozen=True)
class Voters:
    """One labelling function per lexicon and pattern, plus one for sustained abuse across lexicons."""

    lexicons: Mapping[str, Sequence[str]] = field(default_factory=LEXICONS.copy)
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)

    def __post_init__(self):
        if len(self.names) > MAX_VOTERS:
            raise ValueError(f"there may be at most {MAX_VOTERS} voters")

    @property
    def names(self) -> list[str]:
        return ["sustained", *self.lexicons, *self.patterns]

    @property
    def terms(self) -> list[str]:
        return sorted({term for lexicon in self.lexicons.values() for term in lexicon})

    def ballots(self, texts: pa.Array) -> np.ndarray:
        """Return a vote bitmask for each text, with bits in the order of ``names``."""
        words = TokenizedTexts.normalized(texts)
        terms = self.terms
        positions, columns = term_positions(words, terms)

        def score_lexicon(lexicon: Sequence[str]) -> np.ndarray:
            matched = np.unique(positions[np.isin(terms, lexicon)[columns]])
            return np.bincount(words.rows[matched], minlength=len(texts)) * hit_weights(
                words
            )

        votes = [score_lexicon(terms) >= SUSTAINED_ABUSE_THRESHOLD]
        votes += [
            score_lexicon(lexicon) >= VOTE_THRESHOLD
            for lexicon in self.lexicons.values()
        ]
        for pattern in self.patterns.values():
            votes.append(
                pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
            )
        return np.stack(votes, axis=1) @ (1 << np.arange(len(votes)))

    def votes_in(self, bitmasks: np.ndarray) -> np.ndarray:
        """Unpack vote bitmasks into a boolean matrix with one column per voter."""
        return (bitmasks[:, None] >> np.arange(len(self.names)) & 1).astype(bool)
