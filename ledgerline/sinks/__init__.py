"""Writers: replay-safe appends, partition overwrites, snapshots and keyed JSON publishing."""
