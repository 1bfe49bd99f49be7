-- DuckDB's levenshtein counts bytes, so one edit is spelled out here over characters.
SELECT
    a.patient_id AS patient_id_a,
    b.patient_id AS patient_id_b,
    a.dob,
    (a.patient_name <> b.patient_name)::BIGINT AS name_distance
FROM clean_patients a JOIN clean_patients b ON a.dob = b.dob AND a.patient_id < b.patient_id
WHERE abs(length(a.patient_name) - length(b.patient_name)) <= 1
    AND list_bool_or(list_transform(
        range(length(a.patient_name) + 1),
        lambda same: left(a.patient_name, same) = left(b.patient_name, same) AND (
            substr(a.patient_name, same + 2) = substr(b.patient_name, same + 2)
            OR substr(a.patient_name, same + 1) = substr(b.patient_name, same + 2)
            OR substr(a.patient_name, same + 2) = substr(b.patient_name, same + 1)
        )
    ))
