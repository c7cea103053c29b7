"""DataFrame -> DataFrame operators over frames, envelopes, ticks and bars."""
