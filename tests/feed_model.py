"""Reference feed parser that reads whole files sequentially, used to verify the parallel reader."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import date, datetime

CODECS = {
    "UTF_8": "utf-8",
    "UTF_16LE": "utf-16-le",
    "UTF_16BE": "utf-16-be",
    "ISO_8859_1": "latin-1",
}
TIME_FORMATS = {
    "yyyyMMddHHmmss": "%Y%m%d%H%M%S",
    "yyyyMMdd": "%Y%m%d",
    "yyyy-MM-dd HH:mm:ss": "%Y-%m-%d %H:%M:%S",
    "dd.MM.yyyy HH:mm": "%d.%m.%Y %H:%M",
}
EXTRACTION_RULES = (
    "dataset.expected.record.count.extraction",
    "dataset.date.time.extraction",
)


class FeedFormat:
    """An entity's feed format. Invalid properties raise ``KeyError``, ``ValueError`` or ``re.error``."""

    def __init__(self, properties: dict) -> None:
        self.given = properties
        self.codec = CODECS[properties.get("record.characterset", "UTF_8")]
        self.terminator = {r"\r\n": "\r\n", r"\n": "\n", r"\r": "\r"}[
            properties.get("record.record.terminator", r"\r\n")
        ]
        self.delimiter, self.open = self.mark("field.delimiter", ","), self.mark(
            "open.quote", '"'
        )
        self.close = self.mark("close.quote", self.open)
        self.sizes = range(
            self.count("record.min.byte", 1), self.count("record.max.byte", 262144) + 1
        )
        self.ends = {
            unit: (
                self.count(f"header.{unit}", int(unit == "line")),
                self.count(f"trailer.{unit}", 0),
            )
            for unit in ("byte", "line", "record")
        }
        self.regex = re.compile(properties.get("record.validation.regex", "(?s).*"))
        self.time = TIME_FORMATS[
            properties.get("dataset.date.time.pattern", "yyyyMMddHHmmss")
        ]
        unknown_methods = {
            properties.get(f"{rule}.method") for rule in EXTRACTION_RULES
        } - {None, "FILENAME_REGEX", "MANIFEST_REGEX"}
        has_groups = all(
            re.compile(properties.get(f"{rule}.argument", "()")).groups
            for rule in EXTRACTION_RULES
        )
        if (
            unknown_methods
            or not has_groups
            or self.delimiter in (self.open, self.close)
        ):
            raise ValueError

    def mark(self, name, default):
        text = self.given.get(f"record.{name}", default)
        [char] = (
            chr(int(text[1:], 8))
            if re.fullmatch(r"\\[0-7]{3}", text)
            else "\t" if text == r"\t" else text
        )
        if char in " \r\n":
            raise ValueError
        return char

    def count(self, name, default):
        [digits] = re.findall(
            r"\A[0-9]{1,9}\Z", self.given.get(f"{name}.count", str(default))
        )
        return int(digits)

    def inner(self, unit, items):
        n_header, n_trailer = self.ends[unit]
        return items[n_header : max(len(items) - n_trailer, 0)]

    def lines(self, content: bytes) -> list[str | None]:
        content, codec = self.inner("byte", content), self.codec
        for bom_codec in ("utf-8", "utf-16-le", "utf-16-be"):
            if content.startswith(bom := "\ufeff".encode(bom_codec)):
                content, codec = content[len(bom) :], bom_codec
                break
        terminator = self.terminator.encode(codec)
        unit_size = len(" ".encode(codec))
        lines = [b""]
        for offset in range(0, len(content), unit_size):
            lines[-1] += content[offset : offset + unit_size]
            if lines[-1].endswith(terminator) and len(lines[-1]) % unit_size == 0:
                lines[-1:] = lines[-1][: -len(terminator)], b""
        decoded_lines = [
            try_decode(line, codec) for line in (lines if lines[-1] else lines[:-1])
        ]
        return decoded_lines[:-1] if decoded_lines[-1:] == ["\x1a"] else decoded_lines

    def fields(self, lines: list[str]) -> list[str] | str | None:
        """Parse lines into fields. Return ``"open"`` for an unterminated quote, or None for malformed input."""
        fields, state = [""], "start"
        for line_index, line in enumerate(lines):
            fields[-1] += self.terminator * bool(line_index)
            for char in line:
                if state == "quoted":
                    state = "closed" if char == self.close else state
                    fields[-1] += char * (state == "quoted")
                elif char == self.delimiter:
                    fields, state = [*fields, ""], "start"
                elif (state, char) in (("start", self.open), ("closed", self.close)):
                    fields[-1], state = (
                        fields[-1] + char * (state == "closed"),
                        "quoted",
                    )
                elif state == "closed" or char in (self.open, self.close):
                    return None
                else:
                    fields[-1], state = fields[-1] + char, "plain"
        if state == "quoted":
            return "open"
        if self.given.get("record.last.field.has.delimiter") == "true":
            return fields[:-1] or None if state == "start" else None
        return fields

    def records(self, content: bytes) -> list[tuple]:
        """Parse a file into one ``(first line number, line count, fields, text)`` tuple per record."""
        body = self.inner("line", self.lines(content))
        records = []
        start = 0
        while start < len(body):
            end, fields = start, "open"
            while fields == "open" and end < len(body) and body[end] is not None:
                end += 1
                fields = self.fields(body[start:end])
            text = self.terminator.join(body[start:end])
            if not isinstance(fields, list) or len(text.encode()) not in self.sizes:
                end, fields = start + 1, None
            if body[start] is None or body[start].strip(" "):
                records.append(
                    (self.ends["line"][0] + start + 1, end - start, fields, text)
                )
            start = end
        return self.inner("record", records)

    def misses(self, section: str, content: bytes) -> bool:
        lines, (n_header, n_trailer) = self.lines(content), self.ends["line"]
        lines_to_check = (
            lines[:n_header][:1]
            if section == "header"
            else lines[n_header:][-1:] * bool(n_trailer)
        )
        if (
            pattern := self.given.get(f"{section}.validation.pattern")
        ) is None or not lines_to_check:
            return False
        as_regex = (
            str
            if self.given.get(f"{section}.validation.pattern.is.regex") == "true"
            else re.escape
        )
        return lines_to_check[0] is None or not re.fullmatch(
            as_regex(pattern.removesuffix(r"\r\n")), lines_to_check[0]
        )

    def pick(self, files: dict[str, bytes]) -> dict[str, tuple]:
        manifest_glob = self.given.get("dataset.manifest.file.glob")
        entries = {}
        statuses = {}
        manifests = [
            name
            for name in sorted(files)
            if manifest_glob is not None and matches_glob(manifest_glob, name)
        ]
        for line in (
            try_decode(raw, "utf-8")
            for name in manifests
            for raw in re.split(b"[\r\n]", files[name])
        ):
            if line and (name := re.split("[ ;|]", line)[0]) and name[0] != "#":
                entries[name] = line
        for name in {*files, *entries}:
            if name in manifests:
                statuses[name] = "manifest", None, None
            elif name not in files:
                statuses[name] = "missing", *self.extract(name, entries[name])
            elif matches_glob(self.given.get("src.file.glob", "*"), name) and (
                manifest_glob is None or name in entries
            ):
                statuses[name] = "picked", *self.extract(name, entries.get(name))
            else:
                statuses[name] = "ignored", None, None
        return statuses

    def extract(self, file_name, manifest_entry):
        def apply_rule(rule):
            source_text = {
                "FILENAME_REGEX": file_name,
                "MANIFEST_REGEX": manifest_entry,
            }.get(self.given.get(f"{rule}.method"))
            match = source_text is not None and re.search(
                self.given.get(f"{rule}.argument", "()"), source_text
            )
            return match and match[1] or ""

        count_text, time_text = map(apply_rule, EXTRACTION_RULES)
        try:
            timestamp = datetime.strptime(time_text, self.time)
        except ValueError:
            timestamp = None
        round_trips = timestamp and timestamp.strftime(self.time) == time_text
        return int(count_text) if re.fullmatch("[0-9]{1,12}", count_text) else None, (
            timestamp if round_trips else None
        )


def try_decode(content, codec):
    try:
        return content.decode(codec)
    except UnicodeError:
        return None


def matches_glob(glob, name):
    return bool(
        re.fullmatch(
            "".join({"*": ".*", "?": "."}.get(c) or re.escape(c) for c in glob),
            name,
            re.DOTALL,
        )
    )


def matches_type(value, data_type):
    patterns = {
        "INTEGER": "-?[0-9]{1,18}",
        "DECIMAL": r"-?[0-9]{1,18}(\.[0-9]{1,2})?",
        "BOOLEAN": "true|false",
    }
    if value and data_type == "DATE":
        try:
            return date.fromisoformat(value).isoformat() == value
        except ValueError:
            return False
    return not value or bool(re.fullmatch(patterns.get(data_type, "(?s).*"), value))


def deliveries(blocks, properties, sources=()):
    """Yield each delivery's key, its entity's ``FeedFormat`` (None if invalid) and its file contents by name."""
    properties_by_owner = defaultdict(dict)
    source_by_entity = dict(sources)
    files_by_delivery = defaultdict(lambda: defaultdict(bytes))
    for owner, scope, name, value in properties:
        properties_by_owner[scope, owner][name] = value
    for entity, key, name, _, content in sorted(blocks):
        files_by_delivery[entity, key][name] += content
    for (entity, key), files in files_by_delivery.items():
        layers = (
            properties_by_owner["source", source_by_entity.get(entity)],
            properties_by_owner["entity", entity],
        )
        try:
            feed_format = FeedFormat(
                {
                    name: value
                    for layer in layers
                    for name, value in layer.items()
                    if value is not None
                }
            )
        except (KeyError, ValueError, re.error):
            feed_format = None
        yield (entity, key), feed_format, dict(files)


def select_feed_files(feed_deliveries):
    """Yield the key, format and content of each selected file in the output of ``deliveries``, in order."""
    for key, feed_format, files in feed_deliveries:
        for name, (status, *_) in (
            sorted(feed_format.pick(files).items()) if feed_format else ()
        ):
            if status == "picked":
                yield (*key, name), feed_format, files[name]


def expected_scan_rows(feed_deliveries):
    """Yield the expected scan rows for the output of ``deliveries``."""
    for key, feed_format, content in select_feed_files(feed_deliveries):
        for line_no, line_count, fields, _ in feed_format.records(content):
            yield *key, line_no, line_count, fields is not None, fields
