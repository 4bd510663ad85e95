"""Syntax tree, parser and constant folding for the template language.

    {{ expression }}
    {% if expression %} ... {% elif expression %} ... {% else %} ... {% endif %}
    {% for message in messages %} ... {% endfor %}
    {% generation %} ... {% endgeneration %}
    {# comment #}

A `-` just inside a tag strips the whitespace on that side. Expressions support strings, integers,
`True`, `False`, names, `+`, `%` on numbers, comparisons, `in`, conditions with `and`, `or` and
`not`, `a if c else b`, and calls to the allowed functions. They are sandboxed by construction: a
dotted name is only a key into the render context, so templates cannot access attributes, indexes
or other Python objects.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

_TAG_PATTERN = re.compile(r"(\{\{.*?\}\}|\{%.*?%\}|\{#.*?#\})", re.DOTALL)

_OPERATORS = {
    ast.Add: operator.add,
    ast.Mod: lambda left, right: operator.index(left) % operator.index(right),
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, container: item in container,
    ast.NotIn: lambda item, container: item not in container,
}


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported feature."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Call:
    function: Callable
    arguments: tuple["Expression", ...]


@dataclass(frozen=True)
class Conditional:
    test: "Expression"
    then: "Expression"
    otherwise: "Expression"


@dataclass(frozen=True)
class Output:
    value: "Expression"


@dataclass(frozen=True)
class If:
    test: "Expression"
    then: "Block"
    otherwise: "Block"


@dataclass(frozen=True)
class Generation:
    body: "Block"


@dataclass(frozen=True)
class ForMessages:
    body: "Block"


Expression = Constant | Name | Call | Conditional
Block = tuple[Output | If | Generation | ForMessages, ...]


def parse(source: str, functions: Mapping[str, Callable[[str], object]]) -> Block:
    """Parse a template into a syntax tree. It may call the pure, single-argument `functions`."""
    return _Parser(source, functions).block()[0]


def fold_constants(block: Block, constants: Mapping[str, object]) -> Block:
    """Inline and evaluate constants, eliminate dead branches and merge adjacent literal text."""
    folded = []
    for node in (
        part for statement in block for part in _fold_statement(statement, constants)
    ):
        match folded[-1:], node:
            case [Output(Constant(previous_text))], Output(Constant(text)):
                folded[-1] = Output(Constant(f"{previous_text}{text}"))
            case _, Output(Constant("")):
                pass
            case _:
                folded.append(node)
    return tuple(folded)


def _fold_statement(statement: object, constants: Mapping[str, object]) -> Block:
    match statement:
        case Output(value):
            return (Output(_fold_expression(value, constants)),)
        case If(test, then, otherwise):
            test = _fold_expression(test, constants)
            if isinstance(test, Constant):
                return fold_constants(then if test.value else otherwise, constants)
            return (
                If(
                    test,
                    fold_constants(then, constants),
                    fold_constants(otherwise, constants),
                ),
            )
        case _:
            return (type(statement)(fold_constants(statement.body, constants)),)


def _fold_expression(
    expression: Expression, constants: Mapping[str, object]
) -> Expression:
    def fold_all(*operands: Expression) -> tuple[Expression, ...]:
        return tuple(_fold_expression(operand, constants) for operand in operands)

    match expression:
        case Name(name) if name in constants:
            return Constant(constants[name])
        case Conditional(test, then, otherwise):
            (test,) = fold_all(test)
            if isinstance(test, Constant):
                return _fold_expression(then if test.value else otherwise, constants)
            return Conditional(test, *fold_all(then, otherwise))
        case Call(function, arguments):
            arguments = fold_all(*arguments)
            if not all(isinstance(argument, Constant) for argument in arguments):
                return Call(function, arguments)
            try:
                return Constant(function(*(argument.value for argument in arguments)))
            except (TypeError, ZeroDivisionError) as error:
                raise TemplateError(
                    f"an expression cannot be computed: {error}"
                ) from error
    return expression


class _Parser:
    def __init__(self, source: str, functions: Mapping[str, Callable]):
        self._tokens = _tokens(source)
        self._functions = functions

    def block(self, *end_tags: str) -> tuple[Block, str, str]:
        """Parse up to one of `end_tags`; return the statements and that tag's keyword and rest."""
        nodes = []
        for keyword, rest in self._tokens:
            if keyword in end_tags and (keyword == "elif" or not rest):
                return tuple(nodes), keyword, rest
            nodes.append(self._statement(keyword, rest))
        if end_tags:
            raise TemplateError(f"{end_tags[-1]} is missing")
        return tuple(nodes), "", ""

    def _statement(
        self, keyword: str, rest: str
    ) -> Output | If | Generation | ForMessages:
        match keyword, rest.split():
            case "", _:
                return Output(Constant(rest))
            case "{{", _:
                return Output(self._expression(rest))
            case "if", _:
                test = self._expression(rest)
                then, end_tag, rest = self.block("elif", "else", "endif")
                if end_tag == "elif":
                    return If(test, then, (self._statement("if", rest),))
                return If(
                    test, then, self.block("endif")[0] if end_tag == "else" else ()
                )
            case "for", ["message", "in", "messages"]:
                return ForMessages(self.block("endfor")[0])
            case "generation", []:
                return Generation(self.block("endgeneration")[0])
        raise TemplateError(f"unexpected tag: {keyword} {rest}")

    def _expression(self, source: str) -> Expression:
        try:
            return self._convert(ast.parse(source, mode="eval").body)
        except (SyntaxError, RecursionError) as error:
            raise TemplateError(f"malformed expression: {source}") from error

    def _convert(self, node: ast.expr) -> Expression:
        def convert_all(*nodes: ast.expr) -> tuple[Expression, ...]:
            return tuple(map(self._convert, nodes))

        match node:
            case ast.Constant(str() | int() as value):
                return Constant(value)
            case ast.Name() | ast.Attribute(ast.Name()):
                return Name(ast.unparse(node))
            case ast.Tuple(items) | ast.List(items):
                return Call(lambda *values: values, convert_all(*items))
            case ast.UnaryOp(ast.Not(), operand):
                return Call(operator.not_, convert_all(operand))
            case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]):
                if type(op) in _OPERATORS:
                    return Call(_OPERATORS[type(op)], convert_all(left, right))
            case ast.BoolOp(op, [first, *others]):
                rest = others[0] if len(others) == 1 else ast.BoolOp(op, others)
                first = self._convert(first)
                rest = Call(bool, convert_all(rest))
                if isinstance(op, ast.Or):
                    return Conditional(first, Constant(True), rest)
                return Conditional(first, rest, Constant(False))
            case ast.IfExp(test, then, otherwise):
                return Conditional(*convert_all(test, then, otherwise))
            case ast.Call(ast.Name(name), [argument], []) if name in self._functions:
                return Call(self._functions[name], convert_all(argument))
        raise TemplateError(f"not allowed in a template: {ast.unparse(node)}")


def _tokens(source: str) -> Iterator[tuple[str, str]]:
    """Yield `(keyword, rest)` tokens. The keyword is empty for plain text and `{{` for output."""
    parts = ["", *_TAG_PATTERN.split(source), ""]
    for previous_tag, text, tag in zip(parts[::2], parts[1::2], parts[2::2]):
        if unclosed := re.search(r"\{[{%#]", text):
            raise TemplateError(f"a tag is not closed: {text[unclosed.start() :][:40]}")
        text = text.lstrip() if previous_tag[-3:-2] == "-" else text
        yield "", text.rstrip() if tag[2:3] == "-" else text
        content = tag[2:-2].removeprefix("-").removesuffix("-").strip()
        if tag.startswith("{{"):
            yield "{{", content
        elif tag.startswith("{%"):
            keyword, rest = re.fullmatch(r"(\w*)\s*(.*)", content, re.DOTALL).groups()
            yield keyword or tag, rest
