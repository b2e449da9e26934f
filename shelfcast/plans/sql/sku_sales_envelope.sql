FROM ${envelopes}
