SELECT * FROM dim_patient
