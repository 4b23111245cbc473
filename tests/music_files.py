"""A small synthetic event log and song catalogue in the app's JSON file format."""

import json
from datetime import datetime, timezone
from pathlib import Path

from tests.support import write_file


def make_event(
    day: int, second: int, user_id: str, song: str = "Rain", **overrides
) -> dict:
    """Build a November 2018 event, by default a play that matches the first catalogue song."""
    event_time = datetime(2018, 11, day, 12, 0, second, tzinfo=timezone.utc)
    return {
        "ts": int(event_time.timestamp()) * 1000 + 796,
        "sessionId": day,
        "itemInSession": second,
        "userId": user_id,
        "firstName": f"Name {user_id}",
        "level": "free",
        "page": "NextSong",
        "song": song,
        "artist": "Ada",
        "length": 200.5,
        "registration": 1540919166796.0,
        **overrides,
    }


def record(
    song_id: str | None, title: str, artist: str, duration: float, **overrides
) -> dict:
    """Build a song catalogue record."""
    ids = {"song_id": song_id, "artist_id": f"id of {artist}"}
    return {
        **ids,
        "title": title,
        "artist_name": artist,
        "duration": duration,
        "year": 0,
        **overrides,
    }


EVENTS_BY_DAY = {
    1: [
        make_event(1, 0, "7"),
        make_event(1, 1, "7", "Unlisted"),
        make_event(1, 2, "", page="Home"),
    ],
    2: [make_event(2, 0, "7", level="paid", firstName="Renamed"), make_event(2, 1, "")],
    # The second event arrives three days late and must not revert the user's upgrade to paid.
    4: [make_event(4, 0, "8", length=200.0), make_event(1, 3, "7")],
}
SONG_FILES = {
    "A/A/1.json": [
        record("s2", "Rain", "Ada", 200.5),
        record("s2", "Retitled", "Ada", 1.0),
    ],
    "A/B/2.json": [record("s1", "Rain", "Bo", 200.5, year=1999)],
    "B/A/3.json": [record(None, "No id", "Ada", 5.0, artist_location="Late")],
}


def write_daily_events(root: Path, day: int, events: list[dict] | None = None) -> str:
    """Write one day's event file and return its path."""
    lines = map(json.dumps, EVENTS_BY_DAY[day] if events is None else events)
    return write_file(root / f"logs/2018/11/2018-11-{day:02}-events.json", *lines)


def write_sources(root: Path, days=tuple(EVENTS_BY_DAY)) -> tuple[str, str]:
    """Write the given days' events and the catalogue; return the log and song directories."""
    for day in days:
        write_daily_events(root, day)
    for name, records in SONG_FILES.items():
        write_file(root / "songs" / name, *map(json.dumps, records))
    return str(root / "logs"), str(root / "songs")
