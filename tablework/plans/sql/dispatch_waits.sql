SELECT row_id, date_diff('second', received, dispatch) AS dispatch_wait_secs FROM timed_calls
