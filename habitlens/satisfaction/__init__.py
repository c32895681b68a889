"""Customer satisfaction: how scores and complaints relate to network quality."""
