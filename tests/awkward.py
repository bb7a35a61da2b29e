"""Generate small test tables with a high rate of edge cases.

All data is synthetic, and the malformed JSON is intentional. Values are drawn from small pools so
that duplicates, ties, conflicts, cycles and dangling references are all common.
"""

import json
import random

from linernotes.model import FIELDS, KINDS
from tests.support import URI_BASE, timestamp_at, to_epoch_millis, make_record

NAMES = [
    "Blue Hours",
    "blue  HOURS ",
    "Blue Hourss",
    "Béa & Co*~.-_/+",
    '<b>"Quoted"</b> \\ back',
    "Two\nLines\tTabbed\r",
    "歌と踊り 🎶",
    "[100%] ^^<x> .",
    "null",
    "ab",
    "",
    " ",
]
RATINGS = [650, 650, 649, 651, 660, 800, 801, 900, 1000, 1001, 1100, 0, -5]
YEARS = ["2016", "2016", "2017", "2017", "2015"]
EDGE_CASE_YEARS = [
    "None",
    "TBA",
    "",
    "02016",
    "2016\n",
    " 2016",
    "2016-17",
    "9" * 30,
    "２０１６",
    "0999",
]
DATES = [
    "2016-07-01T00:00:00Z",
    "2016-06-30T23:59:59Z",
    "2016-09-25T02:30:00Z",
    "2017-01-01T12:00:00Z",
    "2017-07-01T00:00:00Z",
    "2017-12-31T23:59:59Z",
]
EDGE_CASE_DATES = [
    "1970-01-01T00:00:00Z",
    "2017-02-30T00:00:00Z",
    "2017-03-04",
    "2017-3-4",
    "soon",
    "",
]
HOURS = [0, 1, 24, 25, 48, 49, 2015, 2016, 2017, 10775, 10776]
NON_OBJECT_LINES = [
    "",
    "  ",
    "null",
    "[1, 2]",
    "7",
    '"text"',
    "WARNING retrying",
    "{'uri': 'a'}",
]
FILES = [
    "v=1/a/data.jsonlines",
    "v=1/b/data.jsonlines",
    "v=1/c/data.jsonlines",
]
NON_MATCHING_FILES = [
    "v=1/a/data.jsonlines.tmp",
    "v=1/a/retry/data.jsonlines",
    "v=1/a/data_jsonlines",
    "v=0/a/data.jsonlines",
    "loose",
]


class _TableGenerator(random.Random):
    def mostly(self, value, *edge_cases):
        """Return `value` 92% of the time, otherwise None or one of `edge_cases`."""
        return value if self.random() > 0.08 else self.choice([None, *edge_cases])

    def some(self, factory, max_items=3):
        items = [self.mostly(factory()) for _ in range(self.randint(1, max_items))]
        return self.mostly(items, [])

    def name(self):
        return self.mostly(self.choice(NAMES))

    def number(self, max_value):
        return str(self.randint(1, max_value))

    def uri(self, collection, max_id):
        return f"{URI_BASE}{collection}/{self.number(max_id)}"

    def link(self, uri):
        return self.mostly(
            uri, {"@id": None}, "no such <uri> 100%25+", self.uri("album", 20)
        )

    def damaged(self, document):
        text = json.dumps(document, ensure_ascii=self.random() < 0.5)
        if self.random() > 0.1:
            return text
        truncated = text[: self.randrange(len(text))]
        return self.choice(
            [
                truncated,
                truncated,
                text + "}",
                text + text,
                f"{text} x",
                *NON_OBJECT_LINES,
            ]
        )

    def entry(self):
        def make_artist():
            return {"id": self.mostly(self.number(14)), "display_name": self.name()}

        def make_labels_and_year():
            labels = self.some(
                lambda: {"id": self.mostly(self.number(4)), "name": self.name()}, 2
            )
            return {
                "year": self.mostly(self.choice(YEARS), "2015/2016", "/"),
                "labels": labels,
            }

        artwork = self.mostly(
            f"http://cdn.example/albums/{self.number(20)}/a.jpg",
            "/albums/3",
            "x\n/albums/1/albums/22/albums/x",
        )
        rating = self.choice(
            ["6.5", "8.29", "8.557", "10.0", "11", "0", "6.49" + "9" * 50]
        )
        album = {"display_name": self.name(), "artists": self.some(make_artist)}
        return {
            "album": self.mostly({**album, "artwork": {"default": artwork}}),
            "rating": {
                "rating": self.mostly(rating, "N/A", "7,5", "7.", "7\n", "1000", "-1")
            },
            "labels_and_years": self.some(make_labels_and_year, 2),
        }

    def result(self):
        def make_author():
            url = f"{self.choice(['/', '/', '//', ''])}staff/{self.number(4)}"
            return {"url": self.mostly(url), "name": self.name()}

        published_ms = to_epoch_millis(
            timestamp_at(self.choice([-48, -47, 0, 5, 24, 2000]))
        ) + self.choice([0, 0, 999])
        return {
            "id": self.mostly(self.number(25)),
            "url": self.mostly(f"/reviews/{self.number(25)}/"),
            "timestamp": self.mostly(
                published_ms,
                0,
                -1500,
                to_epoch_millis(timestamp_at(-48)) - 1,
                1467331200000,
            ),
            "authors": self.some(make_author, 2),
            "tombstone": self.mostly({"albums": self.some(self.entry, 2)}),
        }

    def fetch(self):
        page_no = self.randint(0, 5)
        return {
            "crawl_id": self.randint(1, 8),
            "page_no": page_no,
            "fetched_at": timestamp_at(self.choice([0, 1, 13, 24, 2016, 10776])),
            "page_url": f"http://reviews.example/feed/{page_no}",
        }

    def next_url(self):
        base_url = self.choice(["", "http://reviews.example"])
        return self.mostly(f"{base_url}/feed/{self.number(6)}", "")

    def page(self, page_id):
        content = {"next_url": self.next_url(), "results": self.some(self.result, 4)}
        return {"page_id": page_id, **self.fetch(), **content}

    def response(self, response_id):
        results = self.some(self.result, 4)
        for result in results or []:
            if result and result["id"] and self.random() < 0.3:
                result["id"] = int(result["id"])
        document = {
            "next": self.next_url(),
            "results": self.mostly(results, "down", {}, [1]),
        }
        body = self.mostly(self.damaged({"limit": 6, **document}))
        status = self.mostly(200, 503)
        return {
            "response_id": response_id,
            **self.fetch(),
            "http_status": status,
            "body": body,
        }

    def exported_entry(self):
        """Yield the entity records for one export of one review, with some missing or late."""
        review_uri = f"{self.uri('review', 25)}/{self.randint(0, 1)}"
        release_uri, rating_uri = (
            f"{review_uri}#itemReviewed/{review_uri[-1]}",
            f"{review_uri}#reviewRating",
        )
        album_uri = self.uri("album", 20)
        fields_by_kind = {
            "Review": {
                "uri": review_uri,
                "url": self.mostly(
                    f"http://reviews.example/{review_uri[-4:]}", "http://a/?b&c"
                ),
                "date_published": self.mostly(self.choice(DATES), *EDGE_CASE_DATES),
                "item_reviewed": self.link(release_uri),
                "review_rating": self.link(rating_uri),
                "publisher": self.link("http://reviews.example/"),
                "author": self.some(lambda: self.link(self.uri("staff", 5)), 2),
            },
            "MusicRelease": {
                "uri": release_uri,
                "release_of": self.link(album_uri),
                "date_published": self.mostly(self.choice(YEARS), *EDGE_CASE_YEARS),
                "record_label": self.some(lambda: self.link(self.uri("label", 5)), 2),
            },
            "MusicAlbum": {
                "uri": self.mostly(album_uri, self.uri("album", 40)) or album_uri,
                "name": self.name(),
                "by_artist": self.some(lambda: self.link(self.uri("artists", 22))),
            },
            "Rating": {
                "uri": rating_uri,
                "rating_value": self.mostly(self.choice(RATINGS)),
                "best_rating": self.mostly(1000),
                "worst_rating": 0,
            },
            "MusicGroup": {"uri": self.uri("artists", 20), "name": self.name()},
            "Person": {
                "uri": self.uri("staff", 4),
                "name": self.name(),
                "url": self.name(),
            },
            "Organization": {
                "uri": self.uri("label", 8),
                "name": self.name(),
                "publisher": self.choice([None, self.uri("label", 8)]),
            },
        }
        export_hours = self.choice(HOURS)
        for kind in KINDS:
            if self.random() > 0.05:
                record_hours = (
                    export_hours if self.random() > 0.2 else self.choice(HOURS)
                )
                names = self.sample(kind.type_names, len(kind.type_names))
                type_names = self.mostly(
                    names, [kind.name], ["Odd Type"], [None, *names, *names]
                )
                row = make_record(
                    kind=kind.name, hours=record_hours, **fields_by_kind[kind.name]
                )
                yield {
                    **row,
                    "run_id": self.randint(1, 6),
                    "type_names": type_names or [],
                }

    def records(self, n_entries):
        rows = [row for _ in range(n_entries) for row in self.exported_entry()]
        self.shuffle(rows)
        rows = [{**row, "line_no": line_no} for line_no, row in enumerate(rows)]
        return rows + self.sample(rows, len(rows) // 10)

    def entity_line(self, line_no, row):
        fields = {
            field.json_name: row[field.name] for field in FIELDS if field.name in row
        }
        edge_cases = [
            {"uri": None},
            {"uri": 7},
            {"name": 1989},
            {"name": ["x"]},
            {"url": True},
            {"type": "Review"},
            {"type": [1]},
            {"ratingValue": "700"},
            {"ratingValue": 700.0},
            {"releaseOf": "bare"},
            {"releaseOf": ""},
            {"releaseOf": []},
            {"releaseOf": {"@id": 1}},
            {"byArtist": {"@id": "one"}},
            {"byArtist": ["bare"]},
            {"author": [{"@id": {}}]},
            {"Name": 1.5e30, "extra": {"nested": [1, ': "']}, "flag": False},
        ]
        overrides = self.choice(edge_cases) if self.random() < 0.12 else {}
        text = self.damaged(
            {"uri": row["uri"], "type": row["type_names"], **fields, **overrides}
        )
        path = self.choice(FILES if self.random() > 0.1 else NON_MATCHING_FILES)
        return {"file_path": path, "line_no": line_no, "line_text": text}

    def triples(self, row):
        def make_triple(predicate, obj, o_type=None):
            kind = "literal" if o_type or self.random() < 0.03 else "iri"
            o_type = self.mostly(o_type, "xsd:string") if kind == "literal" else None
            return {
                "s": row["uri"],
                "p": predicate,
                "o": obj,
                "o_kind": kind,
                "o_type": o_type,
            }

        for name in filter(None, row["type_names"]):
            yield make_triple(
                "rdf:type", "rdfs:Resource" if name == "Resource" else f"schema:{name}"
            )
        for field in FIELDS:
            predicate, value = f"schema:{field.json_name}", row.get(field.name)
            for item in value if isinstance(value, list) else [value]:
                if isinstance(item, str):
                    yield make_triple(predicate, item, "xsd:string")
                elif isinstance(item, int):
                    literal = (
                        self.mostly(str(item), f"0{item}", " 900", "900.0") or "unrated"
                    )
                    yield make_triple(predicate, literal, "xsd:integer")
                elif item and item["@id"]:
                    yield make_triple(predicate, item["@id"])

    def full_name(self):
        return self.mostly(f"{self.choice(NAMES)} - {self.choice(NAMES)}", " ", "ab")

    def album_line(self, line_no):
        text = self.damaged({"fullAlbumName": self.mostly(self.full_name(), 7, ["x"])})
        file_key = {
            "playlist_id": self.choice([1, 1, 1, 2, 3]),
            "file_no": self.choice([0, 2, 10]),
        }
        return {**file_key, "line_no": line_no * 3, "line_text": text}

    def catalog_album(self):
        fields = {"full_name": self.full_name(), "album_pos": self.randint(0, 3)}
        return {"album_id": self.number(60), **fields}

    def catalog_tracks(self):
        tracks = [
            {
                "album_id": str(album_id),
                "track_pos": pos,
                "track_uri": self.mostly(self.number(150)),
            }
            for album_id in range(1, 61)
            for pos in range(self.choice([0, 1, 3, 12]))
        ]
        return tracks + self.sample(tracks, 20)


def generate_edge_case_tables(seed):
    """Return the generated rows for every table, keyed by table name."""
    gen = _TableGenerator(seed)
    min_ratings = {
        "default": 650,
        "acclaimed": 900,
        "same": 650,
        "low": -9,
        "high": 5000,
        "unset": None,
    }
    parents = {
        "Resource": None,
        "Thing": "Resource",
        "CreativeWork": "Thing",
        "Review": "CreativeWork",
        "Rating": "Unlisted",
        "MusicGroup": "Organization",
        "Organization": "Ensemble",
        "Ensemble": "MusicGroup",
    }
    malformed_line = {"playlist_id": 4, "file_no": 0, "line_no": 0, "line_text": "{"}
    return {
        "feed_responses": [gen.response(response_id) for response_id in range(60)],
        "feed_pages": [gen.page(page_id) for page_id in range(60)],
        "entity_records": gen.records(90),
        "entity_lines": [gen.entity_line(*line) for line in enumerate(gen.records(70))],
        "graph_triples": [
            triple for row in gen.records(50) for triple in gen.triples(row)
        ],
        "query_args": [
            {"arg_set": name, "min_rating": rating}
            for name, rating in min_ratings.items()
        ],
        "class_parents": [
            {"class_name": name, "parent_name": parent}
            for name, parent in parents.items()
        ],
        "playlist_lines": [*map(gen.album_line, range(160)), malformed_line],
        "playlist_tracks": [
            {"playlist_id": playlist_id, "slot": slot * 2, "track_uri": gen.number(150)}
            for playlist_id in (1, 2, 4, 5)
            for slot in range(25)
        ],
        "catalog_albums": [gen.catalog_album() for _ in range(130)],
        "catalog_tracks": gen.catalog_tracks(),
        "match_labels": [
            {
                "pair_id": pair_id,
                "listed_name": gen.full_name() or "",
                "catalog_name": gen.full_name(),
                "is_match": gen.mostly(gen.random() < 0.5),
            }
            for pair_id in range(60)
        ],
    }
