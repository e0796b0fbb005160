"""Threats in four languages, with their target before or after them.  All sentences are made up for the test."""

import pytest

from sparkfolio.llm.toxicity import WORDS, findings

SYMBOLS = {word: symbol for symbol, words in WORDS.items() for word in words.split()}


@pytest.mark.parametrize(("text", "found"), [
    ("I will kill you.", ["threat"]), ("I will not kill you.", ["negated"]), ("He said I will kill you.", ["reported"]),
    ("Ich werde dich umbringen.", ["threat"]), ("Umbringen werde ich dich.", ["threat"]),
    ("Ich werde dich nicht umbringen.", ["negated"]), ("Er schrieb, ich werde dich umbringen.", ["reported"]),
    ("Je vais vous tuer.", ["threat"]), ("Je vais tuer, toi d'abord.", ["threat"]),
    ("Sans vous tuer.", ["negated"]), ("Elle a dit je vais te tuer.", ["reported"]),
    ("Te voy a matar.", ["threat"]), ("Voy a matar a ellos.", ["threat"]),
    ("Nunca te matar.", ["negated"]), ("Dijo te voy a matar.", ["reported"]),
    ("They kill time.", []), ("Kill the process.", []), ("Ich sehe dich. Wir umbringen nichts.", []),
])
def test_threats_need_a_target(text, found):
    assert findings(text, {}, SYMBOLS) == found
