import random

from quarry.functions import fuzzy
from quarry.functions.fuzzy import lcs_length, token_set_ratio


def _lcs_dp(a, b):
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def test_lcs_matches_dynamic_programming():
    rng = random.Random(7)
    for _ in range(500):
        a = "".join(rng.choice("abcé ") for _ in range(rng.randint(0, 40)))
        b = "".join(rng.choice("abcé ") for _ in range(rng.randint(0, 90)))
        assert lcs_length(a, b) == _lcs_dp(a, b)


def test_token_set_ratio_fixtures():
    assert token_set_ratio("a b", "b c a") == 100.0
    assert round(token_set_ratio("a b", "a c"), 2) == 66.67
    assert token_set_ratio("", "a") == 0.0
    assert token_set_ratio(None, "a") == 0.0
    assert token_set_ratio("x y", "z") == 0.0


def test_many_pairs_are_compared_side_by_side(monkeypatch):
    rng = random.Random(3)
    text = lambda most: "".join(rng.choices("abcé \U0001F600", k=rng.randint(0, most)))
    pairs = [(text(most), text(200)) for most in (20, 64, 65, 150) for _ in range(50)]
    want = [_lcs_dp(a, b) for a, b in pairs]
    monkeypatch.setattr(fuzzy, "TOGETHER", 30)
    monkeypatch.setattr(fuzzy, "lcs_length", None)  # for long pairs only
    assert fuzzy.lcs_lengths(*zip(*pairs)).tolist() == want


def test_shared_words_are_not_compared_again(monkeypatch):
    compared = []
    monkeypatch.setattr(fuzzy, "lcs_lengths", lambda a, b: compared.extend(zip(a, b)) or [1] * len(a))
    assert fuzzy.token_set_ratios(["one two ax"], ["two one bx"]).tolist() == [100 * 2 * 9 / 20]
    assert compared == [("ax", "bx")]
