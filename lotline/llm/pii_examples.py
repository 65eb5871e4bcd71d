"""Synthetic training examples for the PII tagger, for corpora without labelled spans.

All names, numbers and keys are randomly generated. They are embedded in corpus text, so that the tagger also learns
what ordinary text looks like, and mixed with hard negatives such as dates, prices, versions and titles.
"""

from __future__ import annotations

import random
import re
from collections.abc import Sequence
from string import ascii_letters, ascii_uppercase, digits

from lotline.llm.pii_patterns import Span, is_card_number, find_pattern_spans

Example = tuple[str, list[Span]]

# Template syntax: # is a digit, ^ an uppercase letter, % a hex digit, * a letter or digit, and <n> a number up to 255.
# <w> is a word and <W> a capitalized word. <a|b> picks one alternative, and « » delimit the PII value.
PII_TEMPLATES = {
    "email": (
        "«<w><.|_|><w><||##>@<w><||#>.<||<w>.><com|org|net|de>»",
        "«<w><.<w>| dot <w>|##|> at <w> dot <com|org|net|de>»",
        "«<w><.<w>|##|>< [at] |[at]| (at) |(at)><w><.| [dot] |[dot]| (dot) ><com|org|net|de>»",
    ),
    "ip": (
        "«<n>.<n>.<n>.<n>»",
        "«2001:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%»",
        "«<2001:db8|fe80>::%%%%:%%%%»",
    ),
    "card": (
        "«<4|5>###############»",
        "«<4|5>### #### #### ####»",
        "«<4|5>###-####-####-####»",
    ),
    "phone": (
        "«<+1 ||>(###) ###-####»",
        "«<###-###-####|###.###.####|+## ### ### ###|+## # ## ## ## ##>»",
        "<Tel.|tel:|Phone:|phone|call|Fax:|mobile> «<0### ######|### ### ####|0# ## ## ## ##|##########>»",
        "<Tel.|Phone:|<w> me at|<w> us on|<W> me at> «<### ####|###-####|0### ### ####|0## #### ####|### ### ####>»",
    ),
    "id_number": (
        "«###-##-####»",
        "<SSN|SSN:|passport|Passport no.|DNI|tax id> «<#########|^########|########^>»",
    ),
    "account": (
        "«<DE|FR|ES|GB>##<##################| #### #### #### #### ##>»",
        "<account|Account no.|acct|account number:|Konto|cuenta> «########<|##|####|########>»",
    ),
    "secret": (
        f'<token|api_key|secret|password|TOKEN|apiKey>< = |=|: >"«<{"%" * 40}|{"%" * 32}|{"*" * 23}#>»"',
        "«AKIA" + "<^|^|#>" * 15 + "#»",
        "<token=|Bearer |password=|password: |API key: >«#"
        + "*" * 15
        + "<|********|************************>»",
    ),
    "name": (
        "<Mr.|Mrs.|Ms.|Dr.|Prof.|Herr|Frau|Mme|Sra.|My name is|Signed:|Dear|Name:> «<W> <|||<W> |^. ><W>»",
        "<Mr.|Mrs.|Ms.|Dr.|Prof.|Herr|Frau|Mme|Sra.> «<||<W> |<W> ^. ><W>»",
    ),
    "address": (
        "«<n> <W> <||<W> ><Street|Avenue|Road|Lane|Drive|Boulevard>»",
        "«<Calle <W> <n>|<n> <rue|avenue> <W>|<W> <Straße|Weg> <n>|<W>straße <n>>»",
    ),
}
HARD_NEGATIVE_TEMPLATES = (
    "<20##-0#-##|##/##/20##|##.##.19##|##:##|##:##:##|19##|19##-20##|<May|June|March> <n>, 20##|(20##)>",
    "<$|€|><n><|.##|,###|,###,###|,###.##><|| km| kg>",
    "<version |v|Version |^^ ^^-^^ |<W> >#.#<||.##>",
    "<|||order |ref. |item ><####|######|########|############>",
    "<################|#############|ISBN 978-#-###-#####-#>",
    "<commit |sha1 |checksum: |>" + "%" * 32 + "<|%%%%%%%%>",
    "<W> <W><|| <W>|, <W>| <n>>",
    "<<n> <W>|<W> <n>|page <n>-<n>|<n> <n> <n>|<n>.<n>.9##.<n>|#.#.#.#.#>",
    "<@<w>|www.<w>.com|https://<w>.org/<w>/###|<w>#.<txt|png>|at <w>|<w> dot <w>|<w>_##>",
    "<ISBN|ISBN:|order|Invoice|serial number|<w>> <##########|##########|#########>",
    "Dear <Customer|Valued Customer|Team|Sir and Madam|Sir or Madam|all|<W> Team>",
    "<<Chapter|Part|page|<W> Table> <n><|| <W>| <W> Road| <W> <W> Lane>|<n> The <W> <Road|Street>>",
    "<<W> <Street|Road|Drive><|| <w> <n>>|the <W> <W> <Road|Drive>>",
)

_PLACEHOLDER_ALPHABETS = {
    "#": digits,
    "^": ascii_uppercase,
    "%": "0123456789abcdef",
    "*": ascii_letters + digits,
}
_CHOICE_PATTERN = re.compile(r"<([^<>]*)>")
_FALLBACK_CONTEXT = "We wrote to the office last week. Please send it back at once, or keep it for your own records."


def _fill_template(template: str, words: Sequence[str], rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        word = rng.choice(words)
        substitutions = {
            "w": word,
            "W": word.capitalize(),
            "n": str(rng.randrange(rng.choice((10, 100, 256, 256)))),
        }
        return substitutions.get(match[1], rng.choice(match[1].split("|")))

    while _CHOICE_PATTERN.search(template):
        template = _CHOICE_PATTERN.sub(expand_placeholder, template)
    return "".join(
        rng.choice(_PLACEHOLDER_ALPHABETS.get(character, character))
        for character in template
    )


def _generate_pii_parts(
    kind: str, words: Sequence[str], rng: random.Random
) -> list[str]:
    """Generate a random PII value of the given kind, returned as ``[prefix, value, suffix]``."""
    while True:
        parts = re.split(
            "[«»]", _fill_template(rng.choice(PII_TEMPLATES[kind]), words, rng)
        )
        if (kind == "card") == is_card_number(parts[1]):
            return parts


def made_up_examples(
    contexts: Sequence[str], num_examples: int, seed: int = 0
) -> list[Example]:
    """Generate short labelled texts, each with one or two PII values or hard negatives embedded in context words."""
    rng = random.Random(seed)
    context_words = [
        word
        for word in " ".join([*contexts, _FALLBACK_CONTEXT]).split(" ")
        if not re.search(r"[\d@]", word)
    ]
    words = [
        word.lower() for word in context_words if word.isalpha() and 2 < len(word) < 20
    ]
    # Case conversion can produce a combining mark, as with İ, which would split a word into several tokens.
    words = [word for word in words if (word + word.capitalize()).isalpha()]
    examples = []
    while len(examples) < num_examples:
        insert_at = rng.randrange(len(context_words))
        text = " ".join(
            context_words[max(0, insert_at - rng.choice((0, 3, 3, 3, 7))) : insert_at]
        )
        spans = []
        for _ in range(rng.choice((1, 1, 1, 1, 2))):
            text += " " * bool(text)
            if rng.random() < 0.35:
                text += _fill_template(rng.choice(HARD_NEGATIVE_TEMPLATES), words, rng)
            else:
                prefix, value, suffix = _generate_pii_parts(
                    kind := rng.choice(list(PII_TEMPLATES)), words, rng
                )
                spans.append((kind, len(text + prefix), len(text + prefix + value)))
                text += prefix + value + suffix
        text = " ".join(
            [
                text + rng.choice(("", "", "", ".", ",")),
                *context_words[insert_at : insert_at + rng.choice((0, 3, 3, 7))],
            ]
        )
        # Skip negative examples that accidentally match a PII pattern, such as a valid card number.
        if spans or not find_pattern_spans(text):
            examples.append((text, spans))
    return examples
