"""Decode an HTTP payload and extract text and links from its HTML.

Every regex consumes an unclosed construct to its end instead of retrying at a later position,
so malformed markup is also parsed in linear time.
"""

import html
import re
import zlib

# Guards against decompression bombs.
MAX_INFLATED_BYTES = 256 * 2**20

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_MARKUP = re.compile(
    rf"<(?:(script|style|title|template)(?![\w-]){_ATTRIBUTES}>?(.*?)(?:</\1\s*>|\Z)"
    rf"|(/?[a-z][\w:-]*)({_ATTRIBUTES})>?|!--.*?(?:-->|\Z)|[!?][^>]*>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*|\r)?\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE | re.ASCII)

# HTML elements that produce line breaks, and the URL attribute of each link element.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote br dd details div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section table td th tr ul".split()
)
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
}


def parse_payload(payload: bytes, content_type: str | None, encodings: str) -> dict:
    """Return a payload's `text`, `title`, `links` and `charset`, or `error` if decoding fails.

    `encodings` lists the response's Transfer-Encoding and Content-Encoding values.
    """
    try:
        content = _decode_http_body(
            payload, set(re.findall(r"[\w-]+", encodings.lower()))
        )
    except (ValueError, zlib.error) as error:
        return {"error": str(error)}
    source, charset = _decode_text(content, content_type or "")
    if (content_type or "").lower().startswith("text/plain"):
        return {"text": source, "links": [], "charset": charset}
    return {**parse_html(source), "charset": charset}


def parse_html(source: str) -> dict:
    """Extract the visible `text` (one line per block), the `title` and the unresolved `links`."""
    # Source newlines are just whitespace. Replace them so newlines can mark block boundaries.
    parts = _MARKUP.split(source.replace("\n", " "))
    fragments = [parts[0]]
    links = []
    title = None
    anchor = None
    for hidden_tag, content, tag, attributes, tail in zip(
        *(parts[i::5] for i in range(1, 6))
    ):
        if tag:
            tag = tag.lower()
            if tag.lstrip("/") in _BLOCK_TAGS:
                fragments.append("\n")
            elif tag in _LINK_ATTRIBUTES and (
                url := _get_attribute(attributes, _LINK_ATTRIBUTES[tag])
            ):
                links.append(
                    {"path": f"{tag.upper()}@/{_LINK_ATTRIBUTES[tag]}", "url": url}
                )
                anchor = (links[-1], len(fragments)) if tag == "a" else anchor
            elif tag == "/a" and anchor:
                link, text_start = anchor
                link["text"], anchor = (
                    _normalize_text("".join(fragments[text_start:])),
                    None,
                )
        elif title is None and hidden_tag and hidden_tag.lower() == "title":
            title = _normalize_text(content)
        fragments.append(tail)
    lines = map(_normalize_text, filter(None, "".join(fragments).split("\n")))
    return {"text": "\n".join(filter(None, lines)), "title": title, "links": links}


def _normalize_text(text: str) -> str:
    return " ".join(_unescape(text).split())


def _unescape(text: str) -> str:
    if "&" not in text:
        return text
    # Very long numeric references can exceed Python's integer digit limit and are invalid anyway.
    return html.unescape(re.sub(r"&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", text))


def _get_attribute(attributes: str, attribute_name: str) -> str | None:
    for name, *value_groups in _ATTRIBUTE.findall(attributes):
        if name.lower() == attribute_name:
            # Inside an attribute, `&copy=1` is not a character reference.
            value = re.sub(r"&(?=\w+=)", "&amp;", "".join(value_groups))
            return _unescape(value).strip()
    return None


def _decode_http_body(payload: bytes, encodings: set[str]) -> bytes:
    compressions = encodings & {"gzip", "x-gzip", "deflate"}
    if unsupported := encodings - compressions - {"chunked", "identity"}:
        raise ValueError(f"unsupported coding {min(unsupported)}")
    # Some crawlers dechunk the body but keep the `Transfer-Encoding: chunked` header.
    if "chunked" in encodings and _CHUNK_SIZE.match(payload):
        chunks, offset = [], 0
        while (size_line := _CHUNK_SIZE.match(payload, offset)) and (
            size := int(size_line[1], 16)
        ):
            offset = min(size_line.end() + size, len(payload))
            chunks.append(payload[size_line.end() : offset])
        payload = b"".join(chunks)
    if compressions:
        has_header = "deflate" not in compressions or payload.startswith(b"\x78")
        decompressor = zlib.decompressobj(
            zlib.MAX_WBITS | 32 if has_header else -zlib.MAX_WBITS
        )
        payload = decompressor.decompress(payload, MAX_INFLATED_BYTES)
        if not decompressor.eof:
            raise ValueError(
                "the compressed payload is cut short or inflates beyond the limit"
            )
    return payload


def _decode_text(content: bytes, content_type: str) -> tuple[str, str]:
    """Decode with the header charset, falling back to the meta tag charset and then UTF-8."""
    for charset in _CHARSET.findall(
        f"{content_type} {content[:1024].decode('latin-1')}"
    ):
        try:
            text = content.decode(charset, "replace")
            text.encode()
        except (LookupError, UnicodeError):
            continue
        return text.removeprefix("\N{BYTE ORDER MARK}"), charset.lower()
    return content.decode("utf-8-sig", "replace"), "utf-8"
