"""Row-by-row reference implementations of plans that cannot be expressed in SQL. Each method yields expected rows."""

import json
import re
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal
from functools import cached_property
from itertools import pairwise
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq

from boardpress.plans.listing import plan_sql
from tests.support import plain
from tests.support.tables import query, collect_tuples

BUILD_ID = "20260901-000000"


def _month_index(day):
    return day.year * 12 + day.month - 1


def _month_from_index(index):
    return date(index // 12, index % 12 + 1, 1)


def _group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def _normalize_contact(rule, text):
    return rule, re.sub(r"\D", "", text) if rule == "phone" else text.strip(" ").lower()


class _ReferenceTables:
    def __init__(self, warehouse_dir):
        self.folder = warehouse_dir

    def _rows(self, name):
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]

    @cached_property
    def _files(self):
        return {file.path: file.content for file in self._rows("extract_files")}

    @cached_property
    def _records(self):
        return {
            path: records
            for path, content in self._files.items()
            if (records := plain.parse_records(content))
        }

    @cached_property
    def _sources(self):
        sources = sorted(
            self._rows("board_sources"), key=lambda source: source.file_ord
        )
        return _group_by_key((source.dataset, source) for source in sources)

    @cached_property
    def _templates(self):
        return {
            row.template_name: row.template for row in self._rows("board_templates")
        }

    @cached_property
    def _pages(self):
        return {page.dataset: page.html for page in self._rows("published_reports")}

    @cached_property
    def _uploads(self):
        uploads_by_id = {
            upload.upload_id: upload for upload in self._rows("extract_uploads")
        }
        return sorted(
            uploads_by_id.values(),
            key=lambda upload: (upload.pushed_at, upload.upload_id),
        )

    @cached_property
    def _pushed(self):
        return {upload.path: upload.content for upload in self._uploads}

    def _numbered(self, dataset, files):
        """Return a dataset's merged lines as ``(file_ord, line)`` pairs."""
        sources = self._sources.get(dataset, [])
        if any(plain.detect_file_error(files.get(source.path)) for source in sources):
            return []
        return [
            (source.file_ord, line)
            for source in sources
            for line_no, line in enumerate(plain.decode_lines(files[source.path]))
            if line_no or source is sources[0]
        ]

    def _merged_rows(self, dataset):
        return (
            (dataset, line_no, *line)
            for line_no, line in enumerate(self._numbered(dataset, self._files))
        )

    @cached_property
    def _merged(self):
        lines_by_dataset = {
            dataset: self._numbered(dataset, self._files) for dataset in self._sources
        }
        return {
            dataset: [line for _, line in lines]
            for dataset, lines in lines_by_dataset.items()
            if lines
        }

    def _columns(self):
        """Yield ``(path, field_no, label)``, the non-empty values and the record count for each column."""
        for path, (header, *records) in self._records.items():
            for idx, label in enumerate(header):
                values = [
                    fields[idx]
                    for fields in records
                    if idx < len(fields) and fields[idx]
                ]
                yield (path, idx + 1, label or None), values, len(records)


class _ExtractPlansMixin(_ReferenceTables):
    def normalize_lines(self):
        for path, content in self._files.items():
            yield from (
                (path, line_no, line)
                for line_no, line in enumerate(plain.decode_lines(content))
            )

    def read_extracts(self):
        for path, records in self._records.items():
            encoding = plain.detect_encoding(self._files[path])
            for fields in records[1:]:
                yield path, encoding, *(
                    field or None for field in (fields + [""] * 5)[:5]
                )

    def union_extracts(self):
        for dataset in self._sources:
            yield from self._merged_rows(dataset)

    def audit_sources(self):
        for dataset, sources in self._sources.items():
            for source in sources:
                if code := plain.detect_file_error(self._files.get(source.path)):
                    yield dataset, source.file_ord, source.path, code
            if len(self._merged.get(dataset, [])) == 1:
                yield dataset, sources[0].file_ord, sources[0].path, "no_rows"

    def header_drift(self):
        for dataset, (first, *rest) in self._sources.items():
            for source in rest:
                pair = self._files.get(first.path), self._files.get(source.path)
                headers = [
                    plain.decode_lines(content)[0]
                    for content in pair
                    if not plain.detect_file_error(content)
                ]
                if len(set(headers)) < 2:
                    continue
                old, new = (
                    [label.strip(' "').lower() for label in text.split(",")]
                    for text in headers
                )
                if sorted(old) == sorted(new):
                    drift = "spelling" if old == new else "reordered"
                else:
                    drift = "columns_changed" if {*old} & {*new} else "unrelated"
                yield dataset, source.file_ord, source.path, drift, len(
                    {*new} - {*old}
                ), len({*old} - {*new})

    def record_count_reconciliation(self):
        for path, content in self._files.items():
            n_lines = len(plain.decode_lines(content)) - 1
            if parsed := plain.parse(content):
                (header, *records), n_empty, n_continued = parsed
                n_ragged = sum(len(fields) != len(header) for fields in records)
                yield path, n_lines, True, len(records), n_empty, n_continued, n_ragged
            elif not plain.detect_file_error(content):
                yield path, n_lines, False, None, None, None, None

    def overlapping_extract_lines(self):
        rows = (row for row in self.union_extracts() if row[1] and row[3])
        for key, copies in _group_by_key(
            ((dataset, line), (idx, file)) for dataset, idx, file, line in rows
        ).items():
            if len(copies) > 1:
                yield *key, len(copies), len({file for _, file in copies}), copies[0][
                    0
                ], copies[-1][0]

    def extract_column_profile(self):
        for column, values, n_records in self._columns():
            n_numeric = sum(
                bool(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value)) for value in values
            )
            max_length = max(map(len, values), default=0)
            yield *column, len(values), n_records - len(values), len(
                set(values)
            ), n_numeric, max_length

    @staticmethod
    def _typed(period, segment, metric, value):
        try:
            period_date = date.fromisoformat(period)
        except ValueError:
            period_date = None
        if str(period_date) != period or period_date is None:
            return "bad_period", None, None, None, None
        if not re.fullmatch(r"(-?[0-9]{1,16}(\.[0-9]{1,2})?)?", value):
            return "bad_value", None, None, None, None
        return (
            "ok",
            period_date,
            segment or None,
            metric or None,
            Decimal(value) if value else None,
        )

    def _typed_records(self, content):
        required_columns = ["period", "segment", "metric", "value"]
        header, *records = plain.parse_records(content) or [[]]
        if any(header.count(name) != 1 for name in required_columns):
            return
        for record_no, fields in enumerate(records, start=1):
            if len(fields) != len(header):
                yield record_no, "ragged", None, None, None, None
            else:
                yield record_no, *self._typed(
                    *(fields[header.index(name)] for name in required_columns)
                )

    def load_metric_extracts(self):
        for path, content in self._files.items():
            yield from ((path, *record) for record in self._typed_records(content))

    def figure_history(self):
        initial = {
            file.path: (file.modified_at, file.content)
            for file in self._rows("extract_files")
        }
        uploads = _group_by_key(
            (upload.path, (upload.pushed_at, upload.content))
            for upload in self._uploads
        )
        for path in initial.keys() | uploads.keys():
            open_rows = {}
            for version, (ts, content) in enumerate(
                [initial.get(path, (None, None)), *uploads.get(path, [])]
            ):
                snapshot = {
                    row[2:5]: row[5]
                    for row in self._typed_records(content or b"")
                    if row[3] and row[4]
                }
                for key, open_row in list(open_rows.items()):
                    if key not in snapshot or snapshot[key] != open_row[1]:
                        yield path, *key, *open_rows.pop(key), ts, (
                            "revised" if key in snapshot else "removed"
                        )
                for key, value in snapshot.items():
                    open_rows.setdefault(key, (version, value, ts))
            yield from (
                (path, *key, *open_row, None, None)
                for key, open_row in open_rows.items()
            )

    def _figures(self):
        by_path = _group_by_key(
            (row[0], row[3:])
            for row in self.load_metric_extracts()
            if row[4] and row[5]
        )
        for dataset, sources in self._sources.items():
            for source in sources:
                for period, segment, metric, value in by_path.get(source.path, []):
                    yield (dataset, period, segment, metric), (value, source.file_ord)

    def merge_board_metrics(self):
        for key, versions in _group_by_key(self._figures()).items():
            yield *key, *versions[-1], len(versions), len(
                {value for value, _ in versions} - {None}
            ) > 1

    def board_period_gaps(self):
        months_by_series = _group_by_key(
            ((dataset, segment, metric), _month_index(period))
            for (dataset, period, segment, metric), (value, _) in self._figures()
            if value is not None
        )
        for series, months in months_by_series.items():
            for prev, curr in pairwise(sorted(months)):
                if curr - prev > 1:
                    yield *series, _month_from_index(prev + 1), _month_from_index(
                        curr - 1
                    ), curr - prev - 1

    def transcode_extracts(self):
        for path, content in self._files.items():
            status = plain.detect_file_error(content)
            transcoded = None
            if not status:
                transcoded = "".join(
                    line + "\n" for line in plain.decode_lines(content)
                ).encode("utf-8-sig")
                status = "unchanged" if transcoded == content else "converted"
            sizes = len(content), plain.size(transcoded)
            yield path, plain.detect_encoding(
                content
            ), status, *sizes, plain.sha256_hex(transcoded)

    def upload_line_diff(self):
        for path, uploaded_content in self._pushed.items():
            pair = self._files.get(path), uploaded_content
            old, new = (
                Counter(
                    []
                    if plain.detect_file_error(content)
                    else plain.decode_lines(content)
                )
                for content in pair
            )
            yield from (
                (path, line, old[line], new[line])
                for line in old | new
                if old[line] != new[line]
            )

    def stream_upload_screening(self):
        for upload in self._uploads:
            lines = plain.decode_lines(upload.content)
            if error := plain.detect_file_error(upload.content):
                yield upload.upload_id, upload.path, error.replace(
                    "missing", "deletion"
                ), None, None
            else:
                status = (
                    "pii"
                    if plain.count_findings(lines)
                    else "accepted" if lines[1:] else "no_rows"
                )
                yield upload.upload_id, upload.path, status, len(
                    lines
                ) - 1, plain.count_findings(lines)

    def stream_last_good_extract(self):
        stored = dict(self._files)
        upload_ids = {}
        rejected_counts = Counter()
        for upload in self._uploads:
            if len(plain.parse_records(upload.content)[1:]) >= 10:
                stored[upload.path], upload_ids[upload.path] = (
                    upload.content,
                    upload.upload_id,
                )
            else:
                rejected_counts[upload.path] += 1
        for path in {*stored, *rejected_counts}:
            yield path, upload_ids.get(path), rejected_counts[path], plain.sha256_hex(
                stored.get(path)
            )


class _PrivacyPlansMixin(_ReferenceTables):
    def pii_columns(self):
        for dataset, sources in self._sources.items():
            for header in plain.decode_lines(self._files.get(sources[0].path))[:1]:
                yield from (
                    (dataset, token) for token in plain.find_header_tokens(header)
                )

    def pii_values(self):
        for dataset, lines in self._merged.items():
            for rule, hits in plain.find_matching_lines(lines).items():
                yield dataset, rule, hits[0], len(hits), plain.find_matches(
                    rule, lines[hits[0]]
                )[0][:6] + "…"

    def pii_gate(self):
        for dataset, lines in self._merged.items():
            yield dataset, plain.count_findings(lines), not plain.count_findings(lines)

    def publishable_lines(self):
        for dataset, lines in self._merged.items():
            if not plain.count_findings(lines):
                yield from self._merged_rows(dataset)

    def _spots(self, board):
        lines = self._merged.get(board.dataset, [])
        sources = self._sources.get(board.dataset)
        template = "" if sources else self._templates.get(board.template_name, "")
        unscanned = {
            "deep_line": lines[6000:],
            "header_value": lines[:1],
            "static_page": template.split("\n"),
        }
        for location, texts in unscanned.items():
            yield from (
                (location, rule)
                for text in texts
                for rule in plain.RULES
                if plain.find_matches(rule, text)
            )
        for source in sources[1:] if lines else []:
            header = plain.decode_lines(self._files[source.path])[0]
            yield from (
                ("dropped_header", token) for token in plain.find_header_tokens(header)
            )

    def pii_scan_blind_spots(self):
        for board in self._rows("boards"):
            yield from (
                (board.dataset, *finding, n)
                for finding, n in Counter(self._spots(board)).items()
            )

    def pii_column_findings(self):
        for column, values, _ in self._columns():
            counts = [
                sum(bool(plain.find_matches(rule, value)) for value in values)
                for rule in plain.RULES
            ]
            has_pii_header = bool(plain.find_header_tokens(column[2] or ""))
            if has_pii_header or any(counts):
                yield *column, has_pii_header, *counts

    def warehouse_pii_scan(self):
        for name in ("service_orders", "signups", "pass_periods", "markets"):
            table = pq.read_table(f"{self.folder}/{name}.parquet")
            for field in table.schema:
                values, counts = table[field.name].drop_null().to_pylist(), [None, None]
                if field.type == pa.string():
                    counts = [
                        sum(bool(plain.find_matches(rule, text)) for text in values)
                        for rule in plain.RULES
                    ]
                yield name, field.name, len(plain.find_header_tokens(field.name)), len(
                    values
                ), *counts

    def published_pii_sweep(self):
        for dataset, html in self._pages.items():
            if lines := plain.decode_page_lines(html):
                yield from (
                    (dataset, "header", token, 0, 1)
                    for token in plain.find_header_tokens(lines[0])
                )
                yield from (
                    (dataset, "value", rule, hits[0], len(hits))
                    for rule, hits in plain.find_matching_lines(lines).items()
                )

    @cached_property
    def _holders(self):
        return _group_by_key(
            (_normalize_contact(rule, getattr(account, rule) or ""), account.user_id)
            for account in self._rows("signups")
            for rule in plain.RULES
        )

    def _contacted(self, line):
        """Yield ``(user_id, rule)`` for each account whose contact details appear in the line."""
        for rule in plain.RULES:
            for match in plain.find_matches(rule, line):
                yield from (
                    (user_id, rule)
                    for user_id in self._holders.get(
                        _normalize_contact(rule, match), []
                    )
                )

    def exposed_accounts(self):
        occurrences = _group_by_key(
            ((path, *match), line_no)
            for path, content in self._files.items()
            for line_no, line in enumerate(plain.decode_lines(content))
            for match in self._contacted(line)
        )
        yield from (
            (*key, min(line_numbers), len(set(line_numbers)))
            for key, line_numbers in occurrences.items()
        )

    def withdraw_exposed_pages(self):
        user_ids = {str(account.user_id) for account in self._rows("signups")}
        flagged_datasets = {dataset for dataset, *_ in self.published_pii_sweep()}
        for dataset, html in self._pages.items():
            lines = plain.decode_page_lines(html)
            exposed_ids = {
                str(user_id) for line in lines for user_id, _ in self._contacted(line)
            }
            exposed_ids |= user_ids.intersection(",".join(lines).split(","))
            if dataset in flagged_datasets or len(exposed_ids) >= 10:
                yield dataset, "withdrawn", len(exposed_ids), None
            else:
                yield dataset, "kept" if lines else "unchecked", None, plain.sha256_hex(
                    html
                )

    def person_level_extracts(self):
        user_ids = {str(account.user_id) for account in self._rows("signups")}
        for column, values, _ in self._columns():
            n_distinct = len(set(values))
            n_accounts = len(user_ids.intersection(values))
            if n_accounts >= 10 and 2 * n_accounts >= n_distinct:
                header = plain.decode_lines(self._files[column[0]])[0]
                yield *column, n_distinct, n_accounts, bool(
                    plain.find_header_tokens(header)
                )


class _PublishingPlansMixin(_ReferenceTables):
    def _built(self, board, files, build_id=BUILD_ID, allow_pii=False):
        """Build a board and return ``(status, n_rows, html)``."""
        template = self._templates.get(board.template_name)
        errors = [
            plain.detect_file_error(files.get(source.path))
            for source in self._sources.get(board.dataset, [])
        ]
        lines = [line for _, line in self._numbered(board.dataset, files)]
        if template is None:
            return "no_template", None, None
        if not errors:
            return "static", None, template
        failure_reasons = [
            "__BAKED_CSV__" not in template and "no_marker",
            "missing" in errors and "missing",
            *errors,
            lines and not allow_pii and plain.count_findings(lines) and "pii",
            len(lines) == 1 and "no_rows",
        ]
        if any(failure_reasons):
            return next(filter(None, failure_reasons)), None, None
        html = build_id.join(
            plain.encode_payload(lines)
            .join(template.split("__BAKED_CSV__"))
            .split("__BUILD_ID__")
        )
        return "ok", len(lines) - 1, html

    def _audit(self, board, html):
        return plain.audit_page(html, is_static=board.dataset not in self._sources)

    def _live(self, board, html):
        return self._pages.get(board.dataset) if html is None else html

    def pack_snapshots(self):
        for dataset, lines in self._merged.items():
            if lines[1:]:
                yield dataset, len(lines) - 1, plain.encode_payload(lines)

    def bake_reports(self):
        for board in self._rows("boards"):
            status, n_rows, html = self._built(board, self._files, allow_pii=True)
            status = (
                "no_data"
                if status in ("missing", "undecodable", "empty", "no_rows")
                else status
            )
            yield board.dataset, BUILD_ID, status, html, n_rows, plain.size(html)

    def site_build_preflight(self):
        sorted_boards = sorted(self._rows("boards"), key=lambda board: board.board_ord)
        for site, boards in _group_by_key(
            (board.site, board) for board in sorted_boards
        ).items():
            statuses = (
                (board.dataset, self._built(board, self._files)[0]) for board in boards
            )
            failures = [
                result for result in statuses if result[1] not in ("ok", "static")
            ]
            yield site, len(boards), len(failures), *(
                failures[0] if failures else (None, None)
            )

    def push_impact(self):
        updated_files = self._files | self._pushed
        for board in self._rows("boards"):
            before = self._built(board, self._files)[:2]
            after = self._built(board, updated_files)[:2]
            if before != after:
                yield board.dataset, *before, *after, before[0] == "ok" != after[0]

    def build_boards(self):
        for board in self._rows("boards"):
            status, n_rows, html = self._built(board, self._files)
            n_findings = None if html is None else len(self._audit(board, html))
            yield board.dataset, status, n_rows, plain.size(html), plain.sha256_hex(
                html
            ), n_findings

    def build_boards_allow_pii(self):
        for board in self._rows("boards"):
            status, n_rows, html = self._built(board, self._files, allow_pii=True)
            yield board.dataset, status, n_rows, plain.size(html), plain.sha256_hex(
                html
            )

    def build_selected_boards(self):
        for board in self._rows("boards"):
            status, html = "skipped", None
            if "growth" in board.dataset or "growth" in board.template_name:
                status, _, html = self._built(board, self._files)
            live_html = self._live(board, html)
            yield board.dataset, status, plain.sha256_hex(live_html), len(
                self._audit(board, live_html)
            )

    def resume_stopped_builds(self):
        build_id_by_dataset = {
            page.dataset: page.build_id for page in self._rows("published_reports")
        }
        for site, boards in _group_by_key(
            (board.site, board) for board in self._rows("boards")
        ).items():
            build_ids = {build_id_by_dataset.get(board.dataset) for board in boards} - {
                None
            }
            for board in boards if len(build_ids) > 1 else []:
                status, html = "done", None
                if build_id_by_dataset.get(board.dataset) != max(build_ids):
                    status, _, html = self._built(board, self._files, max(build_ids))
                yield board.dataset, site, max(build_ids), status, plain.sha256_hex(
                    self._live(board, html)
                )

    def rebuild_on_upload(self):
        files = self._files | self._pushed
        changed_paths = {
            path
            for path, content in self._pushed.items()
            if content != self._files.get(path)
        }
        for board in self._rows("boards"):
            if paths := changed_paths & {
                source.path for source in self._sources.get(board.dataset, [])
            }:
                status, n_rows, html = self._built(board, files, "20260908-000000")
                live_version = (
                    "new" if html else "old" if board.dataset in self._pages else "none"
                )
                yield board.dataset, len(
                    paths
                ), status, n_rows, live_version, plain.sha256_hex(
                    self._live(board, html)
                )

    def release_sites(self):
        boards, outcomes = self._rows("boards"), {}
        for site, site_boards in _group_by_key(
            (board.site, board) for board in boards
        ).items():
            builds = [
                (board, *self._built(board, self._files)) for board in site_boards
            ]
            if any(html is None for *_, html in builds):
                outcomes[site] = "build_failed"
            else:
                has_findings = any(
                    self._audit(board, html) for board, *_, html in builds
                )
                outcomes[site] = "audit_failed" if has_findings else "released"
            for board, status, _, html in builds:
                live_html = (
                    html
                    if outcomes[site] == "released"
                    else self._pages.get(board.dataset)
                )
                yield board.dataset, site, outcomes[site], status, plain.sha256_hex(
                    live_html
                )
        for dataset in self._pages.keys() - {board.dataset for board in boards}:
            prefix, slash, _ = dataset.partition("/")
            site = prefix if slash and prefix in outcomes else None
            live_html = (
                None if outcomes.get(site) == "released" else self._pages[dataset]
            )
            yield dataset, site, outcomes.get(site), None, plain.sha256_hex(live_html)

    def build_manifest(self):
        entry_counts = Counter()
        for board in sorted(self._rows("boards"), key=lambda board: board.board_ord):
            _, n_rows, html = self._built(board, self._files)
            if html is not None:
                entry_counts[board.site] += 1
                src = (
                    "|".join(
                        source.path for source in self._sources.get(board.dataset, [])
                    )
                    or None
                )
                build_info = BUILD_ID, "2026-09-01T00:00:00+00:00"
                yield board.site, entry_counts[
                    board.site
                ], board.dataset, *build_info, n_rows, plain.size(html), src

    def audit_reports(self):
        for board in self._rows("boards"):
            yield from (
                (board.dataset, code)
                for code in self._audit(board, self._pages.get(board.dataset))
            )

    def unpack_reports(self):
        for dataset, html in self._pages.items():
            yield from (
                (dataset, line_no, line)
                for line_no, line in enumerate(plain.decode_page_lines(html))
            )

    def published_data_drift(self):
        for dataset, current_lines in self._merged.items():
            if published_lines := plain.decode_page_lines(self._pages.get(dataset, "")):
                n_common = (
                    Counter(current_lines[1:]) & Counter(published_lines[1:])
                ).total()
                counts = (
                    n_common,
                    len(current_lines) - 1 - n_common,
                    len(published_lines) - 1 - n_common,
                )
                yield dataset, current_lines[0] != published_lines[
                    0
                ], *counts, current_lines == published_lines

    def _manifest_entries(self):
        """Yield ``(site, dataset, build_id), (rows, bytes, n_sources)`` for each entry, in archive order."""

        def get_typed_field(obj, name, expected_type):
            return (
                obj[name]
                if isinstance(obj, dict) and type(obj.get(name)) is expected_type
                else None
            )

        for manifest in sorted(
            self._rows("build_manifests"), key=lambda manifest: manifest.manifest_id
        ):
            try:
                body = json.loads(manifest.body)
            except ValueError:
                continue
            for entry in get_typed_field(body, "boards", list) or []:
                key = (
                    manifest.site,
                    get_typed_field(entry, "out", str),
                    get_typed_field(body, "build_id", str),
                )
                if None not in key:
                    n_sources = len(get_typed_field(entry, "src", list) or [])
                    yield key, (
                        get_typed_field(entry, "rows", int),
                        get_typed_field(entry, "bytes", int),
                        n_sources,
                    )

    def manifest_history(self):
        last_row_counts = {}
        for key, stats in sorted(dict(self._manifest_entries()).items()):
            prev_count, last_row_counts[key[:2]] = (
                last_row_counts.get(key[:2]),
                stats[0],
            )
            yield *key, *stats, prev_count, None not in (
                prev_count,
                stats[0],
            ) and 2 * stats[0] < prev_count

    def manifest_reconciliation(self):
        entries = sorted(self._manifest_entries(), key=lambda entry: entry[0][2])
        expected = {
            dataset: (build_id, size, rows)
            for (_, dataset, build_id), (rows, size, _) in entries
        }
        for dataset in expected.keys() - self._pages.keys():
            yield dataset, expected[dataset][0], "page_missing"
        for page in self._rows("published_reports"):
            if page.dataset not in expected:
                yield page.dataset, None, "unlisted"
                continue
            text = plain.decode_page_text(page.html)
            actual = page.build_id, plain.size(page.html), text and text.count("\n") - 1
            checks = zip(
                ("other_build", "bytes_differ", "rows_differ"),
                expected[page.dataset],
                actual,
            )
            yield page.dataset, expected[page.dataset][0], next(
                (code for code, a, b in checks if a != b), "ok"
            )

    def build_large_board(self):
        def format_field(value):
            text = "" if value is None else str(value)
            return (
                '"' + text.replace('"', '""') + '"'
                if re.search('[",\r\n]', text)
                else text
            )

        columns = "order_id, ordered_at::DATE, market_id, segment, amount"
        orders = collect_tuples(
            query(
                self.folder, f"SELECT DISTINCT {columns} FROM service_orders ORDER BY 1"
            )
        )
        records = [
            "order_date,market_id,segment,amount",
            *(",".join(map(format_field, order[1:])) for order in orders),
        ]
        extract = "".join(record + "\n" for record in records).encode("utf-8-sig")
        lines = plain.decode_lines(extract)
        if plain.count_findings(lines) or not orders:
            yield len(extract), (
                "pii" if orders else "no_rows"
            ), None, None, None, None, None
        else:
            page = f"<script>let v='{BUILD_ID}',d=(s=>{{return s}})('{plain.encode_payload(lines)}')</script>"
            stats = (
                len(lines) - 1,
                len(page),
                plain.sha256_hex(page),
                len(plain.audit_page(page, False)),
            )
            yield len(extract), "ok", *stats, sum(order[-1] or 0 for order in orders)

    def refresh_sql_extracts(self):
        stored = {}
        for as_of in (date(2026, 7, 31), date(2026, 8, 9)):
            jobs = {
                "scorecard": plan_sql()["nsm_scorecard"],
                "month_to_date": "SELECT ordered_at::DATE AS order_date, count(DISTINCT order_id) AS n_orders"
                f" FROM service_orders WHERE ordered_at >= '{as_of.replace(day=1)}' GROUP BY 1",
                "growth": plan_sql()["growth_scoreboard"],
                "first_order": plan_sql()["first_order_yoy"].replace(
                    "2026-08-31", str(as_of)
                ),
            }
            for job, sql in jobs.items():
                orders_as_of = (
                    f"(FROM service_orders WHERE ordered_at::DATE <= '{as_of}')"
                )
                rows = query(self.folder, sql.replace("service_orders", orders_as_of))
                if len(rows) >= 10:
                    total = sum(
                        sum(rows[name].to_pylist())
                        for name in rows.column_names
                        if name.startswith("n_")
                    )
                    stored[job] = ",".join(rows.column_names), len(rows), total
                yield as_of, job, len(rows), (
                    "written" if len(rows) >= 10 else "refused"
                ), *stored.get(job, [None] * 3)

    def refresh_and_publish(self):
        """Yield rows without ``n_bytes``. Only scorecards have labels, or numbers long enough to match a PII rule."""
        cells = query(
            self.folder,
            "SELECT market_id, concat(segment, chr(10), sum(amount)) FROM (SELECT DISTINCT * FROM service_orders)"
            " GROUP BY market_id, date_trunc('month', ordered_at), ROLLUP (segment)",
        )
        blocked = {
            (market_id, "scorecard")
            for market_id, text in collect_tuples(cells)
            if plain.find_matching_lines(["", text])
        }
        for *key, n_rows, status, total in collect_tuples(
            query(self.folder, plan_sql()["refresh_extracts"])
        ):
            if status == "written":
                status = "pii" if tuple(key) in blocked else "published"
            yield *key, status, n_rows, total if status == "published" else None


class _CustomerPlansMixin(_ReferenceTables):
    def linked_accounts(self):
        component_by_user, first_user_by_contact = {}, {}
        for account in self._rows("signups"):
            component_by_user[account.user_id] = {account.user_id}
            identifiers = [
                (text or "").strip(" ").lower()
                for text in (account.email, account.advertising_id)
            ]
            for contact in enumerate(
                [re.sub("[^0-9]", "", account.phone or ""), *identifiers]
            ):
                if contact[1].strip("0-"):
                    linked_user_id = first_user_by_contact.setdefault(
                        contact, account.user_id
                    )
                    merged = (
                        component_by_user[account.user_id]
                        | component_by_user[linked_user_id]
                    )
                    component_by_user.update(dict.fromkeys(merged, merged))
        yield from (
            (user_id, min(component), len(component))
            for user_id, component in component_by_user.items()
        )

    def _conversions(self, owners):
        """Yield ``(signup_month, converted)`` for each account owner."""
        signups = _group_by_key(
            (owners[row.user_id], row.signup_at)
            for row in self._rows("signups")
            if row.signup_at
        )
        orders = _group_by_key(
            (owners.get(row.user_id), row.ordered_at)
            for row in self._rows("service_orders")
        )
        for owner_id, signup_times in signups.items():
            day = min(signup_times).date()
            yield day.replace(day=1), any(
                0 <= (ts.date() - day).days <= 90 for ts in orders.get(owner_id, [])
            )

    def first_order_rate_by_person(self):
        person_by_user = {
            user_id: person_id for user_id, person_id, _ in self.linked_accounts()
        }
        person_conversions = _group_by_key(self._conversions(person_by_user))
        for cohort, accounts in _group_by_key(
            self._conversions({user: user for user in person_by_user})
        ).items():
            persons = person_conversions.get(cohort, [])
            if cohort < date(2026, 6, 1):
                rates = (
                    sum(group) / len(group) if group else None
                    for group in (accounts, persons)
                )
                yield cohort, len(accounts), len(persons), *rates

    def growth_projection(self):
        state_names = {
            (1, 1): "retained",
            (0, 1): "returning",
            (1, 0): "churned",
            (0, 0): "dormant",
        }
        active_months = _group_by_key(
            (order.user_id, _month_index(order.ordered_at))
            for order in self._rows("service_orders")
            if order.user_id is not None and order.ordered_at < datetime(2026, 9, 1)
        )
        transitions, customers = defaultdict(Counter), Counter()
        for months in map(set, active_months.values()):
            later_months = range(min(months) + 1, _month_index(date(2026, 9, 1)))
            states = [
                "new",
                *(
                    state_names[month - 1 in months, month in months]
                    for month in later_months
                ),
            ]
            customers[states[-1]] += 1
            for state, next_state in pairwise(states):
                transitions[state][next_state] += 1
        for months_ahead in range(25):
            yield from (
                (months_ahead, state, float(customers[state]))
                for state in ("new", *state_names.values())
            )
            prev_customers, customers = customers, Counter()
            for state, count in prev_customers.items():
                outgoing = transitions[state] or Counter([state])
                customers.update(
                    {
                        next_state: count * n / outgoing.total()
                        for next_state, n in outgoing.items()
                    }
                )


class BruteForceReference(
    _ExtractPlansMixin, _PrivacyPlansMixin, _PublishingPlansMixin, _CustomerPlansMixin
):
    """Compute expected rows for a warehouse, with one method named after each plan."""
