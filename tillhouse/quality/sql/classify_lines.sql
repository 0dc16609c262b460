SELECT line_seq, is_cancellation, reason FROM {judged_lines}
