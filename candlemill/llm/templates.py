"""A compiler for chat templates: parse to a syntax tree, fold constants, generate closures.

A template is text with tags. `{{ expression }}` outputs a value. `{% if %}`, `{% elif %}`, `{% else %}` and
`{% endif %}` define conditionals. Text between `{% generation %}` and `{% endgeneration %}` contributes to the loss.
A single top-level `{% for message in messages %}` ... `{% endfor %}` loop is rendered once per turn and defines
`message.role`, `message.content`, `loop.index0`, `loop.length`, `loop.first` and `loop.last`. A `-` just inside a
tag delimiter strips the whitespace on that side.

Expressions are limited to literals, names, comparisons, `+`, `-`, `%`, `and`, `or`, `not`, `a if b else c` and calls
to `trim`, `upper`, `lower`, `capitalize` and `length`. This allowlist is the sandbox: nothing is passed to `eval`, no
object attributes are read, and the work per turn is bounded by the sizes of the template and the turn.

Turn values are escaped on output. Template literals are not, even when concatenated with a turn value by `+` or
selected by `if`, so `{{ '<|' + message['role'] + '|>' }}` renders an unescaped marker.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

TURN_VARIABLES = (
    "message.role",
    "message.content",
    "loop.index0",
    "loop.length",
    "loop.first",
    "loop.last",
)

Renderer = Callable[[Mapping[str, Any], list[tuple[str, bool]]], None]


class TemplateError(ValueError):
    """Raised when a template is malformed or uses syntax that the sandbox does not allow."""


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    function: Callable
    arguments: tuple["Expression", ...]


@dataclass(frozen=True)
class Conditional:
    condition: "Expression"
    chosen: "Expression"
    otherwise: "Expression"


@dataclass(frozen=True)
class Logical:
    """A short-circuit operator: `left` if its truth value equals `decisive`, otherwise `right`.

    `decisive` is True for `or` and False for `and`.
    """

    decisive: bool
    left: "Expression"
    right: "Expression"


Expression = Constant | Name | Apply | Conditional | Logical


@dataclass(frozen=True)
class Output:
    expression: Expression


@dataclass(frozen=True)
class IfStatement:
    condition: Expression
    body: tuple["Statement", ...]
    otherwise: tuple["Statement", ...]


@dataclass(frozen=True)
class Generation:
    body: tuple["Statement", ...]


Statement = Output | IfStatement | Generation

_FUNCTIONS = {
    "trim": str.strip,
    "upper": str.upper,
    "lower": str.lower,
    "capitalize": str.capitalize,
    "length": len,
}
_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mod: lambda left, right: operator.index(left) % right,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda left, right: left in right,
    ast.NotIn: lambda left, right: left not in right,
}

_TAG_PATTERN = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)
_LOOP_TAG = "for message in messages"


def _convert_ast_node(node: ast.expr) -> Expression:
    """Convert a Python AST node to a template expression, rejecting any syntax that is not allowed."""

    def build_apply(function: Callable, *operands: ast.expr) -> Apply:
        return Apply(function, tuple(map(_convert_ast_node, operands)))

    match node:
        case ast.Constant(str() | int() as value):
            return Constant(value)
        case ast.Name(name):
            return Name(name)
        case ast.Attribute(ast.Name(base), field) | ast.Subscript(
            ast.Name(base), ast.Constant(str() as field)
        ):
            return Name(f"{base}.{field}")
        case ast.List(items) | ast.Tuple(items):
            return build_apply(lambda *values: values, *items)
        case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
            type(op) in _OPERATORS
        ):
            return build_apply(_OPERATORS[type(op)], left, right)
        case ast.BoolOp(op, operands):
            return reduce(
                partial(Logical, isinstance(op, ast.Or)),
                map(_convert_ast_node, operands),
            )
        case ast.UnaryOp(ast.Not(), operand):
            return build_apply(operator.not_, operand)
        case ast.IfExp(condition, if_true, if_false):
            return Conditional(*map(_convert_ast_node, (condition, if_true, if_false)))
        case ast.Call(ast.Name(name), [argument], []) if name in _FUNCTIONS:
            return build_apply(_FUNCTIONS[name], argument)
    raise TemplateError(f"not allowed in a template: {ast.unparse(node)}")


def _parse_expression(source: str) -> Expression:
    try:
        return _convert_ast_node(ast.parse(source.strip(), mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"not an expression: {source}") from error


def _tokenize(source: str) -> Iterator[Output | str]:
    """Yield an `Output` for literal text and each `{{ ... }}` tag, and the content of each `{% ... %}` tag."""
    trimmed = re.sub(r"-([%}]\})\s*", r"\1", re.sub(r"\s*(\{[%{])-", r"\1", source))
    for index, part in enumerate(_TAG_PATTERN.split(trimmed)):
        if index % 2:
            yield (
                Output(_parse_expression(part[2:-2]))
                if part[1] == "{"
                else part[2:-2].strip()
            )
        elif "{{" in part or "{%" in part:
            raise TemplateError(f"unclosed tag in {part!r}")
        else:
            yield Output(Constant(part))


def _parse_block(
    tokens: Iterator[Output | str], *end_tags: str
) -> tuple[tuple[Statement, ...], str]:
    """Parse up to one of `end_tags` and return the statements and that tag. An empty tag matches the end of input."""
    body = []
    for token in tokens:
        if isinstance(token, Output):
            body.append(token)
        elif token and (token in end_tags or token.split()[0] in end_tags):
            return tuple(body), token
        elif token.startswith("if "):
            body.append(_parse_choice(token.removeprefix("if"), tokens))
        elif token == "generation":
            body.append(Generation(_parse_block(tokens, "endgeneration")[0]))
        else:
            raise TemplateError(f"unexpected tag: {token}")
    if "" not in end_tags:
        raise TemplateError(f"missing tag: {end_tags[-1]}")
    return tuple(body), ""


def _parse_choice(condition: str, tokens: Iterator[Output | str]) -> IfStatement:
    body, end_tag = _parse_block(tokens, "elif", "else", "endif")
    if end_tag.startswith("elif"):
        else_body = (_parse_choice(end_tag.removeprefix("elif"), tokens),)
    else:
        else_body = _parse_block(tokens, "endif")[0] if end_tag == "else" else ()
    return IfStatement(_parse_expression(condition), body, else_body)


def parse(source: str) -> list[tuple[Statement, ...]]:
    """Parse a template into syntax trees for the sections before, inside and after the message loop."""
    tokens = _tokenize(source)
    return [_parse_block(tokens, end_tag)[0] for end_tag in (_LOOP_TAG, "endfor", "")]


def _fold_expression(
    expression: Expression, scope: Mapping[str, Expression]
) -> Expression:
    match expression:
        case Name(name) if name not in scope:
            raise TemplateError(f"{name} is not defined here")
        case Name(name):
            return scope[name]
        case Apply(function, arguments):
            folded = tuple(_fold_expression(argument, scope) for argument in arguments)
            if all(isinstance(argument, Constant) for argument in folded):
                return Constant(function(*(argument.value for argument in folded)))
            return Apply(function, folded)
        case Conditional(condition, if_true, if_false):
            condition, if_true, if_false = (
                _fold_expression(part, scope) for part in (condition, if_true, if_false)
            )
            if isinstance(condition, Constant):
                return if_true if condition.value else if_false
            return Conditional(condition, if_true, if_false)
        case Logical(is_or, left, right):
            left = _fold_expression(left, scope)
            right = _fold_expression(right, scope)
            if isinstance(left, Constant):
                return left if bool(left.value) == is_or else right
            return Logical(is_or, left, right)
    return expression


def _has_literal_text(expression: Expression) -> bool:
    """Return whether a template string literal can appear unchanged in the expression's result."""
    match expression:
        case Constant(str()):
            return True
        case (
            Apply(operator.add, (left, right))
            | Conditional(_, left, right)
            | Logical(_, left, right)
        ):
            return _has_literal_text(left) or _has_literal_text(right)
    return False


def _to_output_statements(expression: Expression) -> tuple[Statement, ...]:
    """Convert a folded expression to output statements, separating template literals from turn values."""
    match expression:
        case Apply(operator.add, (left, right)) if _has_literal_text(expression):
            return _to_output_statements(left) + _to_output_statements(right)
        case Conditional(condition, if_true, if_false):
            return (
                IfStatement(
                    condition,
                    _to_output_statements(if_true),
                    _to_output_statements(if_false),
                ),
            )
        case Logical(is_or, left, right):
            return _to_output_statements(
                Conditional(left, left, right)
                if is_or
                else Conditional(left, right, left)
            )
    return (Output(expression),)


def _fold_statement(
    statement: Statement, scope: Mapping[str, Expression]
) -> tuple[Statement, ...]:
    match statement:
        case Output(expression):
            return _to_output_statements(_fold_expression(expression, scope))
        case Generation(body):
            return (Generation(fold_constants(body, scope)),)
        case IfStatement(condition, body, else_body):
            condition = _fold_expression(condition, scope)
            body = fold_constants(body, scope)
            else_body = fold_constants(else_body, scope)
            if isinstance(condition, Constant):
                return body if condition.value else else_body
            return (IfStatement(condition, body, else_body),)


def fold_constants(
    body: tuple[Statement, ...], scope: Mapping[str, Expression]
) -> tuple[Statement, ...]:
    """Resolve names from `scope`, evaluate constant expressions, remove dead branches and merge adjacent text."""
    folded: list[Statement] = []
    for statement in (
        simplified
        for original in body
        for simplified in _fold_statement(original, scope)
    ):
        match folded[-1:], statement:
            case _, Output(Constant("")):
                pass
            case [Output(Constant(previous))], Output(Constant(current)):
                folded[-1] = Output(Constant(f"{previous}{current}"))
            case _:
                folded.append(statement)
    return tuple(folded)


def _compile_expression(expression: Expression) -> Callable[[Mapping[str, Any]], Any]:
    match expression:
        case Constant(value):
            return lambda context: value
        case Name(name):
            return operator.itemgetter(name)
        case Apply(function, arguments):
            evaluators = tuple(map(_compile_expression, arguments))
            return lambda context: function(
                *[evaluate(context) for evaluate in evaluators]
            )
        case Conditional(condition, if_true, if_false):
            predicate, eval_true, eval_false = map(
                _compile_expression, (condition, if_true, if_false)
            )
            return lambda context: (eval_true if predicate(context) else eval_false)(
                context
            )
        case Logical(is_or, left, right):
            eval_left = _compile_expression(left)
            eval_right = _compile_expression(right)
            return lambda context: (
                value
                if bool(value := eval_left(context)) == is_or
                else eval_right(context)
            )


def _compile_statement(
    statement: Statement, escape: Callable[[str], str], bears_loss: bool
) -> Renderer:
    match statement:
        case Output(Constant(value)):
            fragment = (str(value), bears_loss)
            return lambda context, fragments: fragments.append(fragment)
        case Output(expression):
            evaluate = _compile_expression(expression)
            return lambda context, fragments: fragments.append(
                (escape(str(evaluate(context))), bears_loss)
            )
        case Generation(body):
            return compile_renderer(body, escape, bears_loss=True)
        case IfStatement(condition, body, else_body):
            predicate = _compile_expression(condition)
            render_body = compile_renderer(body, escape, bears_loss)
            render_else = compile_renderer(else_body, escape, bears_loss)
            return lambda context, fragments: (
                render_body if predicate(context) else render_else
            )(context, fragments)


def compile_renderer(
    body: tuple[Statement, ...], escape: Callable[[str], str], bears_loss: bool = False
) -> Renderer:
    """Compile statements to a closure that appends (text, loss flag) fragments. Data-dependent output is escaped."""
    renderers = [
        _compile_statement(statement, escape, bears_loss) for statement in body
    ]

    def render(context: Mapping[str, Any], fragments: list[tuple[str, bool]]) -> None:
        for renderer in renderers:
            renderer(context, fragments)

    return renderers[0] if len(renderers) == 1 else render


def compile_template(
    source: str, constants: Mapping[str, str | int], escape: Callable[[str], str]
) -> tuple[Renderer, Renderer, Renderer]:
    """Compile a template into renderers for the conversation prefix, each turn and the suffix."""
    global_scope = {name: Constant(value) for name, value in constants.items()}
    loop_scope = global_scope | {name: Name(name) for name in TURN_VARIABLES}
    prefix, turn, suffix = parse(source)
    return tuple(
        compile_renderer(fold_constants(*section), escape)
        for section in (
            (prefix, global_scope),
            (turn, loop_scope),
            (suffix, global_scope),
        )
    )
