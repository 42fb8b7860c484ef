"""Pure-Python reference implementation of spelling groups that enumerates every single-character edit."""

import re


def extract_words(text):
    return [
        word.encode().lower().decode()
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def is_one_edit_apart(first, second):
    shorter, longer = sorted([first, second], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(first, second)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def expected_spelling_groups(counts):
    counts = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    alphabet = {"", *"".join(counts)}
    neighbors = {}
    corrections = {}
    for word, n in counts.items():
        splits = [
            (word[:i], word[i + n_deleted :])
            for i in range(len(word) + 1)
            for n_deleted in (0, 1)
        ]
        neighbors[word] = {
            head + letter + tail for head, tail in splits for letter in alphabet
        } - {word} & counts.keys()
        best = min(
            neighbors[word],
            key=lambda neighbor: (-counts[neighbor], neighbor),
            default=None,
        )
        corrections[word] = best if best and counts[best] >= 5 * n else None
    for word, n in counts.items():
        root = word
        while corrections[root]:
            root = corrections[root]
        yield word, corrections[word], root, n, len(neighbors[word]), counts.get(
            corrections[word]
        )
