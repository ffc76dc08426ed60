"""License names and notices against a plain scan, on small made-up texts."""

import itertools
import random
import re

import pytest

from tablewright.llm.licenses import NAMES, NOTICES, Automaton, find_licenses, normal, noticed

SCHEMA = "doc_id long, text string, names string, n_words int"


def _expand(template):
    """Every word sequence that a template accepts, with ``any`` for free words."""
    tokens = re.findall(r"[\[\]]|\{\d+\}|[^\s\[\]{}]+", template)

    def read(i):
        ways = [[]]
        while i < len(tokens) and tokens[i] != "]":
            if tokens[i] == "[":
                inner, i = read(i + 1)
                more = [[], *inner]
            elif tokens[i][0] == "{":
                more = [["any"] * n for n in range(int(tokens[i][1:-1]) + 1)]
            else:
                more = [[tokens[i]]]
            ways, i = [a + b for a in ways for b in more], i + 1
        return ways, i

    return read(0)[0]


def test_automata_accept_what_templates_allow():
    draw = random.Random(3)
    for template in ["a b", "a [b] c", "[a] b {2} c", "a [b [c] {1}] a", "[a] [b] c a {1}", "a {2}", "b # [#] a"]:
        automaton, ways = Automaton(template), _expand(template)
        for _ in range(300):
            words = draw.choices("abcd7", k=draw.randrange(1, 9))
            text = normal(" ".join(words))
            for start in range(len(words)):
                fits = [len(way) for way in ways if way and len(way) <= len(words) - start
                        and all(w in ("any", "#" if x == "7" else x) for w, x in zip(way, words[start:]))]
                at = [i for i, c in enumerate(text) if c == 32][start]
                end = automaton.longest(text, at)
                assert (text.count(b" ", at, end) if end >= 0 else 0) == max(fits, default=0)
                assert end < 0 or automaton.anchor in text


@pytest.mark.parametrize("template", ["", "[a]", "{1} a", "# a", "[a"])
def test_templates_without_binding_words_are_refused(template):
    with pytest.raises(ValueError):
        Automaton(template)


def test_names_are_found_at_every_place(spark):
    draw = random.Random(5)
    words = ["MIT", "license", "apache", "gnu", "general", "public", "cc", "by", "byé", "中"]
    texts = ["".join(draw.choice(words) + draw.choice([" ", "-", "\n", " ", ", "]) for _ in range(draw.randrange(60))) for _ in range(200)]
    texts += [None, "", " \n", "MIT License", "mit  license" * 3, "mit license " * 5000]
    got = {r["doc_id"]: r for r in find_licenses(spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        want = [(label, at) for name, label in NAMES.items() for at in range(len(found)) if found[at:at + len(name.split())] == name.split()]
        assert got[i]["n_words"] == len(found)
        assert sorted(map(tuple, got[i]["names"])) == sorted(want)


def test_notices_need_their_whole_wording():
    automata = {label: Automaton(template) for label, template in NOTICES.items()}
    text = "Some words. This work is licensed under the GNU General Public License, version 3. Released under the MIT License."
    assert noticed(normal(text), automata) == [{"label": "gpl-notice", "word": 5, "end": 14}, {"label": "mit-notice", "word": 14, "end": 19}]
    for word in ("under", "GNU", "Public"):
        assert [n["label"] for n in noticed(normal(text.replace(word, "other", 1)), automata)] == ["mit-notice"]
    for template in NOTICES.values():
        shortest = min(_expand(template), key=len)
        longest = max(itertools.islice(_expand(template), 5000), key=len)
        assert noticed(normal(" ".join(shortest).replace("#", "3")), automata) and noticed(normal(" ".join(longest).replace("#", "3")), automata)


def test_empty_table(spark):
    assert find_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
