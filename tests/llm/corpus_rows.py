"""Small made-up documents for the corpus tests."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words_of(text):
    return WORD.findall(text or "")


def made_up_words(n, seed, vocabulary=3000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def near_copy(words, changes, seed):
    """The words with some of them replaced."""
    rng, out = random.Random(seed), list(words)
    for i in rng.sample(range(len(out)), changes):
        out[i] = f"changed{rng.randrange(10**6)}"
    return out


def components(ids, links):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}
