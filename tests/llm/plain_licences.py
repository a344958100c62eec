"""Pure-Python reference licence scanner that scores every notice and searches every directory."""

import math
import re
from collections import Counter, defaultdict
from itertools import pairwise

from skyloom.llm.licence_templates import (
    FALLBACKS,
    QUALIFIER_PATTERNS,
    UNKNOWN,
    VERSION_PATTERN,
)


def normalize_text(text: str) -> str:
    return re.sub(
        r"copyright \d{4}[^\n.]*", " ", text.lower().replace("licenc", "licens")
    )


def count_terms(text: str) -> Counter:
    words = re.findall(r"[^\W_]+(?:\.\d+)?", text)
    return Counter([*words, *map(" ".join, pairwise(words))])


def extract_variant(text: str) -> tuple:
    return set(re.findall(VERSION_PATTERN, text)), [
        bool(re.search(q, text)) for q in QUALIFIER_PATTERNS
    ]


class ReferenceLicenceScanner:
    def __init__(self, templates: list[tuple]):
        unique_templates = {
            (licence, normalize_text(text)): names for licence, text, names in templates
        }
        self.templates = [(*key, names) for key, names in unique_templates.items()]
        self.spread = Counter(
            term for _, text in unique_templates for term in count_terms(text)
        )
        self.postings = defaultdict(list)
        for template_id, (_, text) in enumerate(unique_templates):
            for term, weight in self.vector(text).items():
                self.postings[term].append((template_id, weight))

    def vector(self, text: str) -> dict[str, float]:
        n = len(self.templates)
        weights = {
            term: (1 + math.log(count))
            * (1 + math.log((1 + n) / (1 + self.spread[term])))
            for term, count in count_terms(text).items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    def judged(self, notice: str) -> tuple | None:
        """Return (tier, negated similarity, licence, similarity) for the best match, or None."""
        vector = self.vector(notice)
        cosines = Counter()
        candidates = []
        for term in vector.keys() & self.postings.keys():
            for template_id, weight in self.postings[term]:
                cosines[template_id] += vector[term] * weight
        for template_id, cosine in cosines.items():
            licence, text, names = self.templates[template_id]
            if round(cosine, 6) >= 0.6 and (names is None or vector.keys() & names):
                variant_differs = names is not None and extract_variant(
                    text
                ) != extract_variant(notice)
                candidates.append(
                    (
                        variant_differs,
                        -round(cosine, 6),
                        UNKNOWN if variant_differs else licence,
                    )
                )
        if not candidates:
            return None
        _, neg_similarity, licence = min(candidates)
        tier = sum(rank for rank, group in enumerate(FALLBACKS, 1) if licence in group)
        return tier, neg_similarity, licence, -neg_similarity

    def own(self, text: str | None, include_full_text: bool = False) -> tuple | None:
        text = normalize_text(text or "")
        separators = ("\n", r"\n(?:[^\w\n]|_)*\n", r"\n[ \t\r]*\n")
        notices = {
            segment for separator in separators for segment in re.split(separator, text)
        }
        return min(
            filter(None, map(self.judged, notices | {text * include_full_text})),
            default=None,
        )

    def verdicts(self, files: list[tuple]) -> list[tuple]:
        """Return (licence, similarity, origin, source path) for each (repo, path, text)."""
        file_matches = []
        licences_by_dir = defaultdict(list)
        for repo, path, text in files:
            *directory, name = path.split("/")
            file_matches.append(self.own(text, name.startswith("LICENSE")))
            if file_matches[-1] and name.startswith("LICENSE"):
                licences_by_dir[repo, *directory].append((file_matches[-1], path))

        def resolve_licence(file_match: tuple | None, repo: str, path: str) -> tuple:
            if file_match:
                return *file_match[2:], "own", path
            for depth in range(path.count("/"), -1, -1):
                if candidates := licences_by_dir[repo, *path.split("/")[:depth]]:
                    return *min(candidates)[0][2:], "inherited", min(candidates)[1]
            return None, None, None, None

        return [
            resolve_licence(file_match, repo, path)
            for file_match, (repo, path, _) in zip(file_matches, files)
        ]
