"""Running loads: the table store, single loads, manifests, replays."""
