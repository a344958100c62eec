"""Reference implementation that parses and validates whole delivery files with csv and tomllib."""

import csv
import io
import re
import tomllib
from collections import Counter, defaultdict

from skyloom.queries.statements import load_statement
from tests.support import connect_duckdb, read_records

_NAME_HEADERS = (
    "proper names",
    "Designation",
    "HIP",
    "Bayer ID",
    "Constellation",
    "Origin",
    "Language",
    "Date of Adoption",
)
_DOC_TYPES = {
    "code": str,
    "name_latin": str,
    "name_english": str,
    "stars_figure": int,
    "stars_unformed": int,
    "description": str,
}


def parse_unsigned_int(text: str | None, max_digits: int = 18) -> int | None:
    return int(text) if re.fullmatch(f"[0-9]{{1,{max_digits}}}", text or "") else None


def parse_csv_rows(lines: list[str]) -> list[list[str] | None]:
    """Parse CSV records. The last is None if an unterminated quote consumes the sentinel line."""
    text = "\n".join([*lines, "added"]).removeprefix("\N{BYTE ORDER MARK}")
    *rows, last_row = (
        row for row in csv.reader(io.StringIO(text, newline="\n")) if row
    )
    return rows if last_row == ["added"] else [*rows, None]


def parse_toml_documents(lines: list[str]) -> list[dict] | None:
    """Parse the constellation documents in a TOML file, or return None if the file is invalid."""
    try:
        documents = tomllib.loads("\n".join(lines)).get("constellation", [])
        assert type(documents) is list
        for document in documents:
            assert all(
                type(document[field]) is field_type
                for field, field_type in _DOC_TYPES.items()
            )
            assert type(document.setdefault("stroke", [])) is list
            for stroke in document["stroke"]:
                assert type(stroke["name"]) is type(stroke["comment"]) is str
                assert type(stroke["stars"]) is list
                assert all(type(star) is int for star in stroke["stars"])
    except (tomllib.TOMLDecodeError, AssertionError, KeyError, TypeError):
        return None
    return documents


class Delivery:
    """One delivery's raw files, plus their parsed records keyed by warehouse input table name."""

    def __init__(
        self, files: dict[str, list[str]], fixed_width_tables: dict[str, list[dict]]
    ):
        self.files = defaultdict(list, files)
        self.tables = defaultdict(list, fixed_width_tables)
        self.n_rejected = Counter()
        self._read_names()
        self._read_entries()
        self._read_placements()
        documents = parse_toml_documents(self.files["figures"])
        self.n_rejected["figures"] = int(documents is None)
        self.tables["figure_docs"] = documents or []

    def _closed_rows(self, file_kind: str) -> list[list[str]]:
        rows = parse_csv_rows(self.files[file_kind])
        self.n_rejected[file_kind] += rows.count(None)
        return [row for row in rows if row]

    def _read_names(self) -> None:
        header, *rows = self._closed_rows("names") or [[]]
        for record_no, row in enumerate(rows, start=1):
            record = dict(zip(header, row + [""] * len(header)))
            name, designation, hip, *rest = (
                record.get(h, "").strip() or None for h in _NAME_HEADERS
            )
            hr = (
                parse_unsigned_int(designation[3:].strip())
                if designation and designation.startswith("HR ")
                else None
            )
            self.tables["star_names"].append(
                {
                    "record_no": record_no,
                    "proper_name": name,
                    "designation": designation,
                }
                | {"hip": parse_unsigned_int(hip), "hr": hr}
                | dict(
                    zip(
                        ("bayer_id", "constellation", "origin", "language", "adopted"),
                        rest,
                    )
                )
            )

    def _read_entries(self) -> None:
        columns = (
            "baily",
            "constellation",
            "member_type",
            "seq",
            "latin",
            "english",
            "caption",
        )
        for record_no, row in enumerate(self._closed_rows("entries")[1:], start=1):
            entry = dict(zip(columns, (value or None for value in row)))
            for column in ("baily", "seq"):
                entry[column] = parse_unsigned_int(
                    (entry.get(column) or "").strip(" "), 9
                )
            if len(row) == 7 and all(
                entry[column] is not None for column in columns[:4]
            ):
                self.tables["book_entries"].append({"record_no": record_no} | entry)
            else:
                self.n_rejected["entries"] += 1

    def _read_placements(self) -> None:
        for record_no, row in enumerate(self._closed_rows("placements")[1:], start=1):
            baily, anchor, cluster, *_ = [value.strip() for value in row] + [""] * 3
            if (
                len(row) != 4
                or parse_unsigned_int(baily) is None
                or anchor
                and parse_unsigned_int(anchor) is None
            ):
                self.n_rejected["placements"] += 1
                continue
            self.tables["placements"].append(
                {
                    "record_no": record_no,
                    "baily": int(baily),
                    "anchor_hr": parse_unsigned_int(anchor),
                }
                | {"cluster_id": cluster or None, "note": row[3] or None}
                | {"kind": "anchor" if anchor else "cluster" if cluster else "reason"}
            )

    def source_violations(self) -> dict[tuple[str, str], int]:
        crosswalk = self.tables["crosswalk"]
        bright_stars = self.tables["bright_stars"]
        astrometry = self.tables["astrometry"]
        stars = [s for s in bright_stars if not s["is_ghost"]]
        referenced_hips = {row["hip"] for row in crosswalk} - {None}

        def count_invalid_positions(rows: list[dict], suffix: str) -> int:
            positions = [
                (row[f"ra_deg{suffix}"], row[f"dec_deg{suffix}"]) for row in rows
            ]
            return sum(
                None in p or not (0 <= p[0] < 360 and -90 <= p[1] <= 90)
                for p in positions
            )

        def count_missing_ids(rows: list[dict], key: str) -> int:
            return len(set(range(1, len(rows) + 1)) - {row[key] for row in rows})

        file_kinds = ("crosswalk", "bright", "astrometry", "names", "clusters")
        n_referenced_lines = sum(
            parse_unsigned_int(line[8:14].strip()) in referenced_hips
            for line in self.files["astrometry"]
        )
        violations = {
            (kind, "missing_file"): int(not self.files[kind]) for kind in file_kinds
        } | {
            ("crosswalk", "rejected_line"): len(self.files["crosswalk"])
            - len(crosswalk),
            ("bright", "rejected_line"): len(self.files["bright"]) - len(bright_stars),
            ("astrometry", "rejected_line"): n_referenced_lines - len(astrometry),
            ("names", "rejected_line"): self.n_rejected["names"],
            ("clusters", "rejected_line"): self._rejected_cluster_lines(),
            ("crosswalk", "numbering"): count_missing_ids(crosswalk, "baily"),
            ("bright", "numbering"): count_missing_ids(bright_stars, "hr"),
            ("crosswalk", "grade"): sum(
                not 1 <= row["id_quality"] <= 6 for row in crosswalk
            ),
            ("bright", "position"): count_invalid_positions(stars, "_j2000"),
            ("astrometry", "position"): count_invalid_positions(
                [row for row in astrometry if row["ra_deg"] is not None], ""
            ),
            ("clusters", "position"): count_invalid_positions(
                self.tables["star_clusters"], "_j2000"
            ),
            ("bright", "magnitude"): sum(
                s["vmag"] is None or not -2 <= s["vmag"] <= 14 for s in stars
            ),
            ("astrometry", "missing_hip"): len(
                referenced_hips - {row["hip"] for row in astrometry}
            ),
            ("names", "blank_name"): sum(
                not row["proper_name"] for row in self.tables["star_names"]
            ),
        }
        return {key: count for key, count in violations.items() if count}

    def _rejected_cluster_lines(self) -> int:
        decimal_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"
        section, n_rejected = None, 0
        for line in self.files["clusters"]:
            if section_matches := [
                part for part in ("I", "II", "III") if f"Part {part}:" in line
            ]:
                section = section_matches[0]
            elif re.fullmatch("[A-Za-z]+ [0-9]+", line[:11].strip()):
                position = " ".join(line[25:].split()[:6]) + " "
                magnitude = line[11:].split()[5:6]
                if section == "I":
                    n_rejected += not re.fullmatch(
                        f"(([+-]?[0-9]+ ){{2}}{decimal_pattern} ){{2}}", position
                    )
                elif section == "II" and magnitude:
                    n_rejected += not re.fullmatch(decimal_pattern, magnitude[0])
        return n_rejected

    def seed_problems(self) -> set[tuple[str, str]]:
        entries = self.tables["book_entries"]
        documents = self.tables["figure_docs"]
        placements = self.tables["placements"]
        sections = defaultdict(list)
        placements_by_entry = defaultdict(list)
        for entry in entries:
            sections[entry["constellation"], entry["member_type"]].append(entry["seq"])
        for row in placements:
            placements_by_entry[row["baily"]].append(
                (row["anchor_hr"], row["cluster_id"])
            )
        codes = [document["code"] for document in documents]
        strokes = [(d["code"], stroke) for d in documents for stroke in d["stroke"]]
        stroke_points = {
            (code, star) for code, stroke in strokes for star in stroke["stars"]
        }
        figure_members = {
            (e["constellation"], e["seq"])
            for e in entries
            if e["member_type"] == "figure"
        }
        anchor_counts = [
            (sum(a is not None for a, _ in rows), len(rows))
            for rows in placements_by_entry.values()
        ]

        def is_contiguous_from_one(numbers: list[int]) -> bool:
            return sorted(numbers) == list(range(1, len(numbers) + 1))

        def has_blank_values(rows: list[dict], *columns: str) -> bool:
            return any(
                not (row[column] or "").strip() for row in rows for column in columns
            )

        violations = {
            ("entries", "numbering"): not is_contiguous_from_one(
                [entry["baily"] for entry in entries]
            ),
            ("entries", "broken_sequence"): not all(
                map(is_contiguous_from_one, sections.values())
            ),
            ("entries", "member_type"): {kind for _, kind in sections}
            - {"figure", "unformed"},
            ("entries", "blank_text"): has_blank_values(entries, "latin", "english"),
            ("figures", "repeated_code"): len(set(codes)) < len(codes),
            ("figures", "declared_count"): {code for code, _ in sections} - set(codes)
            or any(
                document[f"stars_{kind}"]
                != len(sections.get((document["code"], kind), []))
                for document in documents
                for kind in ("figure", "unformed")
            ),
            ("figures", "undrawn_member"): figure_members - stroke_points,
            ("figures", "stray_points"): stroke_points - figure_members,
            ("figures", "too_short"): any(
                len(stroke["stars"]) < 2 for _, stroke in strokes
            ),
            ("figures", "repeated_name"): len({(c, s["name"]) for c, s in strokes})
            < len(strokes),
            ("placements", "blank_text"): has_blank_values(placements, "note"),
            ("placements", "unknown_entry"): placements_by_entry.keys()
            - {entry["baily"] for entry in entries},
            ("placements", "anchor_and_cluster"): any(
                None not in row for rows in placements_by_entry.values() for row in rows
            ),
            ("placements", "repeated_row"): any(
                len(set(r)) < len(r) for r in placements_by_entry.values()
            ),
            ("placements", "mixed_kinds"): any(
                0 < n < total for n, total in anchor_counts
            ),
            ("placements", "single_anchor"): any(n == 1 for n, _ in anchor_counts),
            ("placements", "several_non_anchor"): any(
                n == 0 and total > 1 for n, total in anchor_counts
            ),
        }
        for kind in ("entries", "figures", "placements"):
            violations[kind, "missing_file"] = not self.files[kind]
            violations[kind, "rejected_record"] = self.n_rejected[kind]
        return {rule for rule, is_violated in violations.items() if is_violated}


def load_reference_deliveries(data_dir: str) -> dict[int, Delivery]:
    files = defaultdict(lambda: defaultdict(list))
    for row in sorted(
        read_records(data_dir, "raw_lines"), key=lambda row: row["line_no"]
    ):
        files[row["delivery_id"]][row["file_kind"]].append(row["line"])
    fixed_width_tables = defaultdict(lambda: defaultdict(list))
    statements = {
        "crosswalk": "ingest_crosswalk",
        "bright_stars": "ingest_bright_stars",
        "astrometry": "ingest_astrometry_slice",
        "star_clusters": "ingest_cluster_sections",
    }
    connection = connect_duckdb(data_dir)
    for table, statement_name in statements.items():
        rows = (
            connection.sql(f"{load_statement(statement_name)} order by 1, 2")
            .to_arrow_table()
            .to_pylist()
        )
        for row in rows:
            fixed_width_tables[row["delivery_id"]][table].append(row)
    return {
        delivery_id: Delivery(files[delivery_id], fixed_width_tables[delivery_id])
        for delivery_id in files
    }
