"""Synthetic findings for training a secret scanner when no labelled data is available.

All credentials are randomly generated and grant no access.
"""

import random
import re
import string

from tillhouse.llm.char_cnn import Snippet

# In the templates, <b:20-40> expands to 20 to 40 characters from alphabet b, and <w> to a pronounceable
# word; <W> is capitalized and <U> is uppercase.
_ALPHABETS = {
    "a": string.ascii_letters + string.digits,
    "b": string.ascii_letters + string.digits + "+/",
    "u": string.ascii_letters + string.digits + "-_",
    "c": string.ascii_uppercase + string.digits,
    "l": string.ascii_lowercase + string.digits,
    "h": "0123456789abcdef",
    "d": string.digits,
    "p": string.ascii_letters + string.digits * 2 + "!#$%&*?^~",
    "s": "!#$%&*?",
    "x": "x",
    "m": "*",
}
_TEMPLATE_SLOT = re.compile(r"<(\w)(?::(\d+)-(\d+))?>")
_UUID_TEMPLATE = "<h:8-8>-<h:4-4>-<h:4-4>-<h:4-4>-<h:12-12>"

# Machine-generated key formats, which count as secrets regardless of context.
_KEY_TEMPLATES = """<a:20-64> <b:40-40> <b:42-86>== <u:24-48> <l:24-40> <c:20-32> ghp_<a:36-36> glpat-<u:20-20> sk-<a:32-48>
    sk_live_<a:24-32> xoxb-<d:11-12>-<a:24-24> AIza<u:35-35> eyJ<u:20-36>.eyJ<u:30-90>.<u:43-43>
    <w>_<a:24-40>""".split()

# Values that count as secrets only after a credential keyword.
_PASSWORD_TEMPLATES = [
    _UUID_TEMPLATE,
    *"<p:8-20> <a:8-16> <l:8-16> <h:16-30> <W><d:2-4><s:1-1> <w><d:2-6> <W><s:1-1><W><d:1-3>".split(),
]

# Placeholders that follow credential keywords in documentation and source code.
_PLACEHOLDER_TEMPLATES = """${<U>_<U>} $<U>_<U> {{<w>.<w>}} [<U>] <x:8-24> <m:6-16> your_<w>_here YOUR_<U>_<U> os.environ[
    <w>.<w>(<w>) self.<w>_<w> get<W><W>() <w><w> <W><w>. <w>-<w> %(<w>)s""".split()

# Long tokens with digits or mixed case that appear in ordinary text.
_HARD_NEGATIVE_TEMPLATES = [
    _UUID_TEMPLATE,
    *"""<w><W><W><W> <W><W><W><d:0-2> <w>_<w>_<w><d:1-3> <U>_<U>_<d:1-4> <w>-<w>-<w>-<d:1-4> <w><d:1-2>.<w>.com
    <w><w><w>.<d:1-3> <W><w><w>.<d:1-3> <U><d:1-2>.<U>.COM //www.<w>.org/<w>/<d:1-6> /usr/<w>/<w><d:1-2>/<W>.<w>
    <w>-<d:1-2>.<d:1-2>.<d:1-2>-<w>.tar.gz 20<d:2-2>-<d:2-2>-<d:2-2>T<d:6-6>Z <U>-20<d:2-2>-<d:5-9>
    <W>_<d:8-8>_<d:4-6>.jpg <w>.<w>.<w>.<W><W> <W>-<W>/<d:1-2>.<d:1-3> <U>-<U>-<U>-<d:1-1>.0
    <w><d:10-16> <w>.<W>.<W>.<w>""".split(),
]

_SECRET_NAMES = """password passwd pwd DB_PASS passphrase secret client_secret SECRET_KEY token access_key
    apiKey auth""".split()
_ASSIGNMENT_CONTEXTS = [
    ("{}=", ""),
    ("{}: ", ""),
    ('{} = "', '"'),
    ("{} = '", "'"),
    ('"{}": "', '",'),
    ("{} => '", "'"),
]
_OTHER_SECRET_CONTEXTS = [("Authorization: Bearer ", ""), ("<w>://<w>:", "@<w>.<w>")]
_NEUTRAL_CONTEXTS = [
    ("", ""),
    ("", ""),
    ("", "."),
    ("(", ")"),
    ('<w> = "', '"'),
    ("<w>: ", ""),
    ("<w>@", ""),
    ("", "@<w>"),
]

# Contexts where high-entropy strings are public, such as checksums and embedded files.
_PUBLIC_CONTEXTS = [
    ("data:image/png;base64,", '"'),
    ('integrity="', '"'),
    ("checksum: ", ""),
    ("ETag: ", ""),
    ("ssh-rsa ", ""),
]


def example_findings(count: int, seed: int = 0) -> list[tuple[Snippet, bool]]:
    """Generate ``(snippet, is_secret)`` pairs, each holding a candidate value and its context."""
    rng = random.Random(seed)

    def fill_slot(slot: re.Match) -> str:
        kind, min_length, max_length = slot.groups()
        if min_length:
            return "".join(
                rng.choices(
                    _ALPHABETS[kind], k=rng.randint(int(min_length), int(max_length))
                )
            )
        onsets = ["", *"bcdfghjklmnprstvwz", "th", "st", "ch", "qu", "pl"]
        codas = ["", "", "", *"dlnrstxy", "ng", "nt"]
        word = "".join(
            rng.choice(onsets) + rng.choice("aeeiou") + rng.choice(codas)
            for _ in range(rng.randint(1, 3))
        )
        return {"w": word, "W": word.capitalize(), "U": word.upper()}[kind]

    def generate_finding() -> tuple[Snippet, bool]:
        name = rng.choice(_SECRET_NAMES)
        secret_contexts = [
            (before.format(name), after) for before, after in _ASSIGNMENT_CONTEXTS
        ] + _OTHER_SECRET_CONTEXTS
        cases = [
            (_KEY_TEMPLATES, secret_contexts + _NEUTRAL_CONTEXTS, True),
            (_PASSWORD_TEMPLATES, secret_contexts, True),
            (_PLACEHOLDER_TEMPLATES, secret_contexts, False),
            (_HARD_NEGATIVE_TEMPLATES, _NEUTRAL_CONTEXTS, False),
            (["<b:24-120>"], _PUBLIC_CONTEXTS, False),
        ]
        [(templates, contexts, is_secret)] = rng.choices(cases, weights=[5, 3, 3, 8, 1])
        before, after = rng.choice(contexts)
        seps = rng.choices([" ", " ", ". ", ", ", "\n", "é ", " | ", "!! "], k=4)
        parts = (
            f"<W> <w>{seps[0]}<w>{seps[1]}<w>{seps[2]}{before}",
            rng.choice(templates),
            f"{after}{seps[3]}<w> <w>",
        )
        if rng.random() < 0.1:
            parts = before, parts[1], after
        return (
            Snippet(*(_TEMPLATE_SLOT.sub(fill_slot, part) for part in parts)),
            is_secret,
        )

    return [generate_finding() for _ in range(count)]
