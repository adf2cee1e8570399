"""Assign the time-ordered fixes of one address to tracks by nearest-neighbour association."""

import math
from collections import OrderedDict, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import product

from skyledger.analytics.filters import TOP_SPEED_NM_PER_MICRO
from skyledger.functions.geo import EARTH_RADIUS_NM, POSITION_ERROR_NM
from skyledger.operators.pieces import State

# Open tracks are indexed by the time since their last fix, in microseconds. Tracks expire after
# the last tier (five minutes), because by then the aircraft could be anywhere in receiver range.
GAP_TIERS_MICROS = (3_600_000, 18_000_000, 75_000_000, 300_000_000)

# The maximum plausible altitude change is the error margin plus the rate times the elapsed time.
ALTITUDE_ERROR_FEET = 1000
TOP_FEET_PER_SECOND = 200

# Altitude difference equivalent to one nautical mile in the association cost.
FEET_PER_NM = 2000

# A single-fix track has no heading and is often an error, so its cost grows at this rate.
SINGLE_FIX_NM_PER_SECOND = 0.05

# Approximate length of the velocity smoothing window, in seconds.
VELOCITY_MEMORY = 5.0

Vector = tuple[float, float, float]
_STATE_VALUES_PER_TRACK = 8
_NEIGHBOUR_CELL_COUNT = 8


@dataclass(eq=False, slots=True)
class Track:
    """An open track. `altitude` is infinite if the latest fix had no altitude."""

    fix: tuple[int, float, float]
    place: Vector
    anchor: tuple
    altitude: float
    velocity: Vector = (0.0, 0.0, 0.0)
    memory: float = 0.0

    def misfit(self, micros: int, position: Vector, altitude: float) -> float:
        """Return a fix's association cost against the predicted position, or inf if unreachable."""
        elapsed_micros = micros - self.fix[0]
        half_chord = min(math.dist(position, self.place) / (2 * EARTH_RADIUS_NM), 1.0)
        seconds = elapsed_micros / 1e6
        altitude_change = abs(altitude - self.altitude)
        altitude_change = altitude_change if math.isfinite(altitude_change) else 0.0
        if (
            2 * EARTH_RADIUS_NM * math.asin(half_chord)
            > _max_distance_nm(elapsed_micros)
            or altitude_change > ALTITUDE_ERROR_FEET + TOP_FEET_PER_SECOND * seconds
        ):
            return math.inf
        predicted = [
            start + speed * seconds for start, speed in zip(self.place, self.velocity)
        ]
        single_fix_penalty = 0.0 if self.memory else SINGLE_FIX_NM_PER_SECOND * seconds
        return (
            math.dist(position, predicted)
            + altitude_change / FEET_PER_NM
            + single_fix_penalty
        )

    def extend(
        self, fix: tuple[int, float, float], position: Vector, altitude: float
    ) -> None:
        """Update the track's position, altitude and smoothed velocity with a new fix."""
        window_seconds = self.memory + (fix[0] - self.fix[0]) / 1e6
        self.velocity = tuple(
            (speed * self.memory + end - start) / max(window_seconds, 1.0)
            for speed, start, end in zip(self.velocity, self.place, position)
        )
        self.fix, self.place, self.memory = (
            fix,
            position,
            min(window_seconds, VELOCITY_MEMORY),
        )
        self.altitude = altitude


class _GridTier:
    """Spatial index of the tracks in one gap tier. Cell size is twice their max travel distance."""

    def __init__(self, max_gap_micros: int):
        self.silence = max_gap_micros
        self._reach = _max_distance_nm(max_gap_micros)
        self._oldest_first: OrderedDict[Track, tuple] = OrderedDict()
        self._cells: dict[tuple, set[Track]] = defaultdict(set)

    def add(self, track: Track) -> None:
        cell = self._oldest_first[track] = tuple(
            x // (2 * self._reach) for x in track.place
        )
        self._cells[cell].add(track)

    def remove(self, track: Track) -> None:
        self._cells[self._oldest_first.pop(track)].remove(track)

    def take_overdue(self, micros: int) -> Iterator[Track]:
        while (oldest := next(iter(self), None)) and micros - oldest.fix[
            0
        ] > self.silence:
            self.remove(oldest)
            yield oldest

    def near(self, position: Vector) -> Iterable[Track]:
        if len(self._oldest_first) <= _NEIGHBOUR_CELL_COUNT:
            return self._oldest_first
        lower_bounds = ((x - self._reach) // (2 * self._reach) for x in position)
        cells = product(*((lower, lower + 1) for lower in lower_bounds))
        return [track for cell in cells for track in self._cells.get(cell, ())]

    def __iter__(self) -> Iterator[Track]:
        return iter(self._oldest_first)


def follow_tracks(points: Iterable[tuple], state: State) -> tuple[list[tuple], State]:
    """Return the track anchor for each (micros, lat, lon, altitude) point, and the updated state.

    An anchor is (fix, inherited): the track's first fix, or the fix restored from `state`.
    The state holds the open tracks, oldest first, serialized as a flat list.
    """
    tiers = [_GridTier(max_gap_micros) for max_gap_micros in GAP_TIERS_MICROS]
    anchors = []
    for offset in range(0, len(state or ()), _STATE_VALUES_PER_TRACK):
        micros, lat, lon, altitude, window_seconds, *velocity = state[
            offset : offset + _STATE_VALUES_PER_TRACK
        ]
        fix = (int(micros), lat, lon)
        tiers[0].add(
            Track(
                fix,
                _to_cartesian(lat, lon),
                (fix, True),
                altitude,
                tuple(velocity),
                window_seconds,
            )
        )

    for micros, lat, lon, altitude in points:
        evicted = ()
        for tier in tiers:
            for track in evicted:
                tier.add(track)
            evicted = list(tier.take_overdue(micros))

        fix, position = (micros, lat, lon), _to_cartesian(lat, lon)
        candidates = [
            (cost, track.fix, track, tier)
            for tier in tiers
            for track in tier.near(position)
            if (cost := track.misfit(micros, position, altitude)) < math.inf
        ]
        if candidates:
            _, _, track, tier = min(candidates)
            tier.remove(track)
            track.extend(fix, position, altitude)
        else:
            track = Track(fix, position, (fix, False), altitude)
        tiers[0].add(track)
        anchors.append(track.anchor)

    open_tracks = (track for tier in reversed(tiers) for track in tier)
    return anchors, [
        n for t in open_tracks for n in (*t.fix, t.altitude, t.memory, *t.velocity)
    ]


def _max_distance_nm(elapsed_micros: int) -> float:
    return POSITION_ERROR_NM + TOP_SPEED_NM_PER_MICRO * elapsed_micros


def _to_cartesian(lat: float, lon: float) -> Vector:
    phi, lam = math.radians(lat), math.radians(lon)
    xy_radius = EARTH_RADIUS_NM * math.cos(phi)
    return (
        xy_radius * math.cos(lam),
        xy_radius * math.sin(lam),
        EARTH_RADIUS_NM * math.sin(phi),
    )
