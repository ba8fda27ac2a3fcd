SELECT * EXCLUDE (partition_id, msg_offset, person_index, msg_time) FROM eligible_persons
