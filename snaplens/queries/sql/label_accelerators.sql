SELECT row_id, bare_count, accelerator_vendor, gpu_vendor, model_family, model_detail FROM labelled
