"""Incrementally updated tables that tolerate interrupted runs, batch replays and late-arriving data."""
