"""Compile a chat template to Python closures.

A template has exactly one loop over the messages, with optional text before and after it. The loop
body can use `message.role`, `message.text`, `loop.index` (1-based), `loop.length`, `loop.first` and
`loop.last`. It cannot access other messages, so a long conversation can be rendered in independent
segments.
"""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from operator import itemgetter

from review_ledger.llm.chat import syntax
from review_ledger.llm.chat.escaping import ControlTokenEscaper, one_line
from review_ledger.llm.chat.syntax import TemplateError

_FUNCTIONS = {
    "trim": str.strip,
    "lower": str.lower,
    "upper": str.upper,
    "length": len,
    "one_line": one_line,
}
_LOOP_NAMES = (
    "message.role",
    "message.text",
    "loop.index",
    "loop.length",
    "loop.first",
    "loop.last",
)


@dataclass
class _RenderBuffer:
    """Accumulates the rendered text, its length in code points, and the generated spans."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


_Renderer = Callable[[Mapping[str, object], _RenderBuffer], None]


class ChatTemplate:
    """A chat template that is parsed, constant-folded, validated and compiled on construction.

    `control_tokens` are escaped in every output that depends on a message, so the template's own
    control tokens must come from its literal text or its `constants`.
    """

    def __init__(
        self,
        source: str,
        control_tokens: Sequence[str],
        constants: Mapping[str, object] | None = None,
    ):
        self.escape = ControlTokenEscaper(control_tokens)
        self.tree = syntax.fold_constants(
            syntax.parse(source, _FUNCTIONS), constants or {}
        )
        loop_indices = [
            i
            for i, node in enumerate(self.tree)
            if isinstance(node, syntax.ForMessages)
        ]
        if len(loop_indices) != 1:
            raise TemplateError("a template needs exactly one loop over the messages")
        (loop_index,) = loop_indices
        self._opening = self._block(self.tree[:loop_index], ())
        self._message = self._block(self.tree[loop_index].body, _LOOP_NAMES)
        self._closing = self._block(self.tree[loop_index + 1 :], ())

    def render(
        self,
        messages: Sequence[tuple[str, str]],
        offset: int = 0,
        total: int | None = None,
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render `(role, text)` pairs; return the text and each generated span's `(start, end)`.

        `messages` may be a segment starting at `offset` in a conversation of `total` messages.
        """
        end = offset + len(messages)
        total = end if total is None else total
        buffer = _RenderBuffer()
        if offset == 0:
            self._opening({}, buffer)
        for index, (role, text) in enumerate(messages, offset + 1):
            values = role, text, index, total, index == 1, index == total
            self._message(dict(zip(_LOOP_NAMES, values)), buffer)
        if end == total:
            self._closing({}, buffer)
        return "".join(buffer.parts), buffer.spans

    def _block(
        self, block: Iterable, names: Collection[str], marked: bool = False
    ) -> _Renderer:
        renderers = [self._statement(node, names, marked) for node in block]

        def render(context: Mapping[str, object], buffer: _RenderBuffer) -> None:
            for renderer in renderers:
                renderer(context, buffer)

        return renderers[0] if len(renderers) == 1 else render

    def _statement(
        self, node: object, names: Collection[str], marked: bool
    ) -> _Renderer:
        match node:
            case syntax.Output(syntax.Constant(value)):
                text = str(value)
                return lambda context, buffer: buffer.write(text)
            case syntax.Output(expression):
                value = _expression(expression, names)
                escape = self.escape.escape
                return lambda context, buffer: buffer.write(escape(str(value(context))))
            case syntax.If(test, then, otherwise):
                condition = _expression(test, names)
                if_true = self._block(then, names, marked)
                if_false = self._block(otherwise, names, marked)
                return lambda context, buffer: (
                    if_true if condition(context) else if_false
                )(context, buffer)
            case syntax.Generation(body) if not marked:
                render_body = self._block(body, names, marked=True)

                def render_generation(
                    context: Mapping[str, object], buffer: _RenderBuffer
                ) -> None:
                    start = buffer.length
                    render_body(context, buffer)
                    buffer.spans.append((start, buffer.length))

                return render_generation
        raise TemplateError("neither the loop nor a generation block can be nested")


def _expression(
    node: syntax.Expression, names: Collection[str]
) -> Callable[[Mapping], object]:
    match node:
        case syntax.Constant(value):
            return lambda context: value
        case syntax.Call(function, arguments):
            evaluators = [_expression(argument, names) for argument in arguments]
            return lambda context: function(
                *[evaluate(context) for evaluate in evaluators]
            )
        case syntax.Conditional(test, then, otherwise):
            condition, if_true, if_false = (
                _expression(part, names) for part in (test, then, otherwise)
            )
            return lambda context: (
                if_true(context) if condition(context) else if_false(context)
            )
        case syntax.Name(name) if name in names:
            return itemgetter(name)
    raise TemplateError(f"unknown name: {node.name}")
