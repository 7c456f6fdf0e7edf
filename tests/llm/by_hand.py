"""Naive reference implementations of the corpus operators, written from their definitions."""

import hashlib
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise

WHITE_SPACE = " \t\n\v\f\r"
SECRET_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
CHAT_ROLE_TRANSITIONS = {"": "su", "s": "u", "u": "a", "a": "u"}


def known_secrets(text: str, whole: bool = False) -> list[tuple[str, int, int]]:
    rules = [
        (
            "assign",
            re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.IGNORECASE | re.ASCII),
            2,
            6,
        ),
        ("access", re.finditer("AKIA[A-Z0-9]+", text), 0, 20),
        ("hex", re.finditer("[0-9a-f]+", text), 0, 24),
    ]
    spans = [
        (kind, *match.span(0 if whole else group))
        for kind, matches, group, min_length in rules
        for match in matches
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def are_spelling_neighbours(word: str, other: str) -> bool:
    if len(word) == len(other):
        return sum(a != b for a, b in zip(word, other)) == 1
    shorter, longer = sorted((word, other), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def find_spelling_variants(
    counts: Counter, min_length=6, min_count=5, min_ratio=5
) -> list[tuple]:
    """Return `(word, canonical form, root, count, neighbour count, canonical count)` tuples."""
    vocab = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    deletion_index, variants = defaultdict(set), {}

    def get_deletion_keys(word: str) -> list[str]:
        return [word[:i] + word[i + 1 :] for i in range(len(word) + 1)]

    for word in vocab:
        for key in get_deletion_keys(word):
            deletion_index[key].add(word)
    for word, n in vocab.items():
        neighbours = [
            w
            for w in set().union(*map(deletion_index.get, get_deletion_keys(word)))
            if are_spelling_neighbours(word, w)
        ]
        best = min(neighbours, key=lambda w: (-vocab[w], w), default=None)
        variants[word] = (
            best if best and vocab[best] >= min_ratio * n else None,
            len(neighbours),
        )

    def find_root(word: str) -> str:
        return find_root(variants[word][0]) if variants[word][0] else word

    return sorted(
        (
            word,
            canonical,
            find_root(word),
            vocab[word],
            n_neighbours,
            vocab.get(canonical),
        )
        for word, (canonical, n_neighbours) in variants.items()
    )


def find_turn_violations(turns: list[tuple]) -> list[str | None]:
    violations, seen = [], set()
    for _, role, text in turns:
        last_char = text.rstrip(WHITE_SPACE)[-1:]
        is_duplicate = (role, text) in seen
        checks = {
            "blank": not last_char,
            "duplicate": is_duplicate,
            "truncated": last_char not in ".!?",
        }
        violations.append(
            next((name for name, failed in checks.items() if failed), None)
        )
        seen.add((role, text))
    return violations


def find_min_cost_edits(
    turns, transitions=CHAT_ROLE_TRANSITIONS, assignable=("user", "assistant")
) -> tuple:
    """Return the cheapest `(cost, audit, repaired turns)`, breaking ties on the full audit."""
    violations = find_turn_violations(turns)
    infeasible = (float("inf"), "", ())

    @cache
    def solve(index: int, prev_role: str, n_inserts: int) -> tuple:
        candidates = (
            [(0, "", ())]
            if index == len(turns) and prev_role in ("", "a")
            else [infeasible]
        )

        def add_candidate(cost: int, edit: str, emitted: tuple, *next_state) -> None:
            suffix_cost, suffix_audit, suffix_turns = solve(*next_state)
            candidates.append(
                (cost + suffix_cost, edit + suffix_audit, emitted + suffix_turns)
            )

        allowed_roles = [
            role for role in assignable if role[0] in transitions[prev_role]
        ]
        for role in allowed_roles if n_inserts < len(transitions) else ():
            add_candidate(2, "I", ((role, ""),), index, role[0], n_inserts + 1)
        if index < len(turns):
            (_, source_role, text), penalty = (
                turns[index],
                violations[index] == "truncated",
            )
            add_candidate(3, "D", (), index + 1, prev_role, 0)
            if violations[index] in (None, "truncated"):
                if source_role and source_role[0] in transitions[prev_role]:
                    add_candidate(
                        penalty,
                        "K",
                        ((source_role, text),),
                        index + 1,
                        source_role[0],
                        0,
                    )
                for role in allowed_roles:
                    add_candidate(
                        2 + penalty, "R", ((role, text),), index + 1, role[0], 0
                    )
        return min(candidates)

    for index in reversed(range(len(turns))):
        for prev_role in transitions:
            solve(index, prev_role, 0)
    return solve(0, "", 0)


def sort_turns(turns: list[tuple]) -> list[tuple]:
    filled = [(turn, role or "", text or "") for turn, role, text in turns]
    return sorted(filled, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))


def build_repair_report(turns: list[tuple]) -> tuple:
    """Build the expected repair report from `(turn, role, text)` tuples.

    Return the counts of numbering gaps, blank, duplicate and truncated turns, and invalid role
    transitions, followed by the repair cost, audit string and SHA-256 of the repaired turns.
    """
    turns = sort_turns(turns)
    turn_numbers = {turn for turn, *_ in turns} - {None}
    violations = find_turn_violations(turns)
    cost, audit, repaired = find_min_cost_edits(turns)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(violations.count, ("blank", "duplicate", "truncated")),
        sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)),
        cost,
        audit,
        hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )
