"""Brute-force reference implementations that operate on in-memory lists of events."""

import itertools
import re
from itertools import pairwise

import numpy as np

START = ("start",)
BOUGHT = ("bought",)
LEFT = ("left",)


def timelines(events):
    """Group timestamped events by user, in chronological order."""
    timestamped = [event for event in events if event["event_ts"]]
    timestamped.sort(
        key=lambda event: (event["user_id"], event["event_ts"], event["event_id"])
    )
    return [
        list(group)
        for _, group in itertools.groupby(timestamped, lambda event: event["user_id"])
    ]


def pause(previous, current):
    """Return the gap between two events in seconds."""
    return int((current["event_ts"] - previous["event_ts"]).total_seconds())


def sessions(events, gap_seconds=1_800):
    """Sessionize timestamped events, returning an ordered list of events per session."""
    result = []
    for timeline in timelines(events):
        result.append([timeline[0]])
        for previous, current in pairwise(timeline):
            if pause(previous, current) > gap_seconds:
                result.append([])
            result[-1].append(current)
    return result


def section_of(page):
    """Return the site section of a page URL."""
    match = re.match("/([a-z]+)", page or "")
    return match[1] if match else "other"


def extract_product(page):
    """Return the product ID in a page URL, or None if there is none."""
    match = re.match("/product/([0-9]+)", page or "")
    return match and match[1]


def get_viewed_locations(events, to_location=lambda page: page):
    """Return the non-null locations of the page views in ``events``."""
    locations = [
        to_location(event["page_url"])
        for event in events
        if event["event_type"] == "page_view"
    ]
    return [location for location in locations if location is not None]


def build_session_path(session, to_location=lambda page: page):
    """Return the locations viewed before the first purchase, followed by the session outcome."""
    pre_purchase = list(
        itertools.takewhile(lambda event: event["event_type"] != "purchase", session)
    )
    return [
        *get_viewed_locations(pre_purchase, to_location),
        BOUGHT if len(pre_purchase) < len(session) else LEFT,
    ]


def _transition_matrix(states, transitions):
    index = {state: i for i, state in enumerate(states)}
    counts = np.zeros((len(index), len(index)))
    for state, next_state in transitions:
        counts[index[state], index[next_state]] += 1
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def compute_page_ranks(pages, transitions, damping=0.85):
    """Compute each page's PageRank by solving the linear system directly."""
    matrix = _transition_matrix(pages, transitions)
    matrix[matrix.sum(axis=1) == 0] = 1 / len(pages)
    teleport = np.full(len(pages), (1 - damping) / len(pages))
    return dict(
        zip(pages, np.linalg.solve(np.eye(len(pages)) - damping * matrix.T, teleport))
    )


def compute_absorption_probabilities(transitions, target=BOUGHT):
    """Solve the Markov chain directly for each state's probability of ending in ``target``."""
    states = list({target, *itertools.chain(*transitions)})
    is_target = [state == target for state in states]
    solution = np.linalg.solve(
        np.eye(len(states)) - _transition_matrix(states, transitions), is_target
    )
    return dict(zip(states, solution))


def compute_roc_auc(labels, scores):
    """Compute ROC AUC as the probability that a positive example scores above a negative one."""
    labels = np.array(labels, dtype=bool)
    scores = np.array(scores)
    return (np.sign(scores[labels, None] - scores[None, ~labels]).mean() + 1) / 2
