"""Builders for raw input records. All people, songs and places in the tests are fictional."""

import json

# 2018-12-30 12:00:00.250 UTC, a Sunday.
NOON = 1_546_171_200_250
HOUR = 3_600_000
DAY = 24 * HOUR

TRIP_HEADER = "trip_id,start,end,bike,duration,from_id,from_name,to_id,to_name,usertype,gender,birthyear"
STATION_FILE = [
    "id,name,city,latitude,longitude,docks,online",
    "1,Quay,Eskoven,37.1,-41.5,12,2015-01-01 08:00:00",
]
ORDER_FILES = {
    "lineorder/0.gz": [
        "1|1|1|1|1|19971231|23|100|3|97",
        "2|1|2|2|1|19971201|24|200|2|196",
    ],
    "lineorder/1.gz": ["3|1|1|3|1||1|300|1|297", "4|1|1|9|2|19971201|1|400|4|384"],
    "part/0.gz": ["1|anvil|B1|PROMO|1", "2|bolt|B1|PROMO|1", "3|gear||PROMO|1"],
    "supplier/0.gz": ["1|one|North|AMERICA", "2|two|East|ASIA"],
    "customer/0.gz": ["1|one|South|AMERICA|", "2|two|West|EUROPE|"],
    "dates/0.gz": ["19971201|1997-12-01|1997|12", "19971231|1997-12-31|1997|12"],
}


def make_event(**overrides: object) -> str:
    defaults = {
        "userId": "7",
        "sessionId": 1,
        "itemInSession": 0,
        "ts": NOON,
        "page": "NextSong",
        "artist": "Anvils",
        "song": "Tide",
        "length": 200.4,
        "level": "free",
        "firstName": "Zanila",
        "lastName": "Miregar",
        "gender": "F",
    }
    return json.dumps(defaults | overrides)


def record(**overrides: object) -> str:
    defaults = {
        "song_id": "S1",
        "title": "Tide",
        "artist_id": "A1",
        "artist_name": "Anvils",
        "duration": 200.4,
        "year": 0,
    }
    return json.dumps(defaults | overrides)


def make_trip(
    trip_id: int,
    start: str = "2018-06-03",
    origin: int = 1,
    to: int = 2,
    name: str = "Quay",
    seconds: int = 60,
) -> str:
    return f"{trip_id},{start} 10:00:00,{start} 11:00:00,5,{seconds},{origin},{name},{to},Pier,Subscriber,,1990"
