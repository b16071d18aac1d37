SELECT row_id, epoch(received)::BIGINT AS received_epoch FROM timed_calls
