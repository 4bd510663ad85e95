"""Reversible escaping that prevents messages from injecting a template's control tokens."""

import re
from collections.abc import Sequence


class ControlTokenEscaper:
    r"""Breaks up control strings with a backslash after their first character.

    `<|im_end|>` becomes `<\|im_end|>`, which in turn becomes `<\\|im_end|>`. All other text stays
    as it is, backslashes included.
    """

    def __init__(self, control_tokens: Sequence[str]):
        reserved = {token[:1] for token in control_tokens} | {"\\"}
        if any(
            len(c) < 2 or c[0] == "\\" or reserved.intersection(c[1:])
            for c in control_tokens
        ):
            raise ValueError(
                "control strings need two characters or more and no backslash, "
                "and none may hold the first character of any after its own first"
            )
        token_parts = [
            (re.escape(token[0]), re.escape(token[1:])) for token in control_tokens
        ]
        self._plain = re.compile(
            "|".join(rf"{a}(?=\\*{b})" for a, b in token_parts) or "(?!)"
        )
        self._escaped = re.compile(
            "|".join(rf"{a}\\(?=\\*{b})" for a, b in token_parts) or "(?!)"
        )

    def escape(self, text: str) -> str:
        return self._plain.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(lambda match: match[0][0], text)


def one_line(text: str) -> str:
    """Escape newlines and backslashes for use in a newline-terminated field."""
    return text.replace("\\", r"\\").replace("\n", r"\n")


def unescape_newlines(text: str) -> str:
    return re.sub(r"\\([\\n])", lambda match: "\n" if match[1] == "n" else "\\", text)
