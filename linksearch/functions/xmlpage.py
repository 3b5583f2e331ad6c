"""Reads one page element from one dump line, in a single pass over its XML.

A line is accepted when, after one leading XML declaration and surrounding
white space are removed, it is exactly one well-formed XML element followed by
nothing but comments and white space.  The root's name is not checked.  Comments
before the element and processing instructions beside it are not accepted.

Spark's ``xpath_*`` functions parse the whole line again for every value that
they return, and set up a parser each time, which costs far more than the parse.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from xml.parsers import expat

import pyarrow as pa

XML_DECLARATION = re.compile(r"^<\?xml[^>]*\?>")
EDGE_SPACE = " \t\n\v\f\r"
XML_SPACE = " \t\n\r"
PAGE = "struct<title: string, text: string, all_text: string, stamps: array<string>, redirect: string>"
FIELDS = {"title": pa.string(), "text": pa.string(), "all_text": pa.string(), "stamps": pa.list_(pa.string()),
          "redirect": pa.string()}


def read_page(line: str) -> tuple[str, str, str, list[str], str | None] | None:
    """Title, text, all character data, revision times and redirect target of a line; None if it is not accepted.

    Child elements count only outside any namespace.
    """
    element = XML_DECLARATION.sub("", line.strip(EDGE_SPACE)).strip(EDGE_SPACE)
    path: list[str] = []  # names of the open elements, below the wrapper; '' for those in a namespace
    spaces = [""]
    title: list[str] = []
    text: list[str] = []
    everything: list[str] = []
    stamps: list[str] = []
    redirects: list[str] = []
    roots = titles = loose = 0

    def start(name: str, attributes: dict[str, str]) -> None:
        nonlocal roots, titles
        spaces.append(attributes.get("xmlns", spaces[-1]))
        path.append("" if spaces[-1] else name)
        if len(path) == 2:
            roots += 1
        elif len(path) == 3 and path[2] == "title":
            titles += 1
        elif len(path) == 3 and path[2] == "redirect":
            redirects.append(attributes.get("title", ""))

    def end(_: str) -> None:
        path.pop()
        spaces.pop()

    def characters(data: str) -> None:
        nonlocal loose
        if len(path) < 2:
            loose += bool(data.strip(XML_SPACE))
            return
        everything.append(data)
        if len(path) > 2 and path[2] == "title" and titles == 1:
            title.append(data)
        elif len(path) > 3 and path[2] == "revision":
            if path[3] == "text":
                text.append(data)
            elif path[3] == "timestamp" and len(path) == 4:
                stamps.append(data)

    def comment(_: str) -> None:
        nonlocal loose
        loose += len(path) == 1 and not roots

    def instruction(*_: str) -> None:
        nonlocal loose
        loose += len(path) == 1

    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.StartElementHandler, parser.EndElementHandler, parser.CharacterDataHandler = start, end, characters
    parser.CommentHandler, parser.ProcessingInstructionHandler = comment, instruction
    try:  # inside a wrapper, a line can hold neither a declaration nor a document type
        parser.Parse(f"<_>{element}</_>", True)
    except expat.ExpatError:
        return None
    if roots != 1 or loose:
        return None
    return "".join(title), "".join(text), "".join(everything), stamps, (redirects or [""])[0] or None


def read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with a ``line``, and its ``page`` (see :data:`PAGE`), which is null if the line is not accepted."""
    for batch in batches:
        lines = batch["line"].cast(pa.binary())
        pages = [None if line is None else read_page(line.decode("utf-8", "replace")) for line in lines.to_pylist()]
        columns = zip(*[page or (None,) * len(FIELDS) for page in pages]) if pages else [[]] * len(FIELDS)
        page = pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, FIELDS.values())], list(FIELDS),
                                          mask=pa.array([page is None for page in pages], pa.bool_()))
        yield pa.RecordBatch.from_arrays([*batch.columns, page], [*batch.schema.names, "page"])
